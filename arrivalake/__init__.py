"""arrivalake: a Spark data lake of US arrival records and city features.

Builds a star schema (arrivals fact; port, country, temperature, airport and
demographics dimensions) from raw deliveries, checks its quality, and answers
questions such as which port cities attract the most holders of each visa
category and how arrivals relate to a city's weather, population and airports.
"""
