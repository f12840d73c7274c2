"""Declared schemas of the raw inputs and of the lake tables.

Raw inputs are read with these schemas instead of inferring types, which saves
an inference pass over every file and keeps types stable from one delivery to
the next.  Lake tables are read back with their declared schema so that
partition columns keep their place and type.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def schema_from_ddl(spec: str) -> T.StructType:
    """Turn ``"name type, ..."`` (flat, simple types) into a nullable StructType.

    Works without a running session, so schemas can be module constants.
    """
    fields = []
    for item in spec.split(","):
        name, type_name = item.strip().rsplit(" ", 1)
        fields.append(T.StructField(name.strip("`"), _TYPES[type_name], True))
    return T.StructType(fields)


# Raw inputs, as delivered by the source systems.
ARRIVALS_RAW = schema_from_ddl(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
    "i94bir double, i94visa double, `count` double, dtadfile string, visapost string, "
    "occup string, entdepa string, entdepd string, entdepu string, matflag string, "
    "biryear double, dtaddto string, gender string, insum string, airline string, "
    "admnum double, fltno string, visatype string"
)
TEMPERATURE_RAW = schema_from_ddl(
    "dt date, AverageTemperature double, AverageTemperatureUncertainty double, "
    "City string, Country string, Latitude string, Longitude string"
)
AIRPORTS_RAW = schema_from_ddl(
    "ident string, type string, name string, elevation_ft bigint, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string"
)
DEMOGRAPHICS_RAW = schema_from_ddl(
    "city string, state string, median_age double, male_population int, "
    "female_population int, total_population int, number_of_veterans int, "
    "foreign_born int, average_household_size double, state_code string, race string, "
    "`count` int"
)
PORTS_RAW = schema_from_ddl("port_code string, city string, state string")
COUNTRIES_RAW = schema_from_ddl("country_code bigint, country_name string")
VISA_TYPES_RAW = schema_from_ddl("visatype string, visa_category string")
US_STATES_RAW = schema_from_ddl("state_name string, state_code string")

RAW_SCHEMAS: dict[str, T.StructType] = {
    "i94_arrivals": ARRIVALS_RAW,
    "city_temperature": TEMPERATURE_RAW,
    "airport_codes": AIRPORTS_RAW,
    "city_demographics": DEMOGRAPHICS_RAW,
    "port_codes": PORTS_RAW,
    "country_codes": COUNTRIES_RAW,
    "visa_types": VISA_TYPES_RAW,
    "us_states": US_STATES_RAW,
}

# Header names of the semicolon-separated demographics delivery, mapped to the
# column names used everywhere else.
DEMOGRAPHICS_HEADERS = {
    "City": "city",
    "State": "state",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "number_of_veterans",
    "Foreign-born": "foreign_born",
    "Average Household Size": "average_household_size",
    "State Code": "state_code",
    "Race": "race",
    "Count": "count",
}

# Lake tables.
IMMIGRATION = schema_from_ddl(
    "cicid int, entry_year int, entry_month int, origin_country_code int, "
    "entry_port_code string, i94mode int, age double, gender string, visatype string"
)
TEMPERATURE = schema_from_ddl(
    "date date, avg_temp double, temp_std double, city string, country string"
)
AIRPORT = schema_from_ddl(
    "iso_country string, state string, city string, small_airport bigint, "
    "medium_airport bigint, large_airport bigint"
)
DEMOGRAPHICS = schema_from_ddl(
    "city string, state string, median_age double, male_pct double, female_pct double, "
    "veteran_pct double, foreigner_pct double"
)
PORT = schema_from_ddl("port_code string, city string, state string")
COUNTRIES = schema_from_ddl("country_code bigint, country_name string")
CITY_FEATURES = schema_from_ddl(
    "city string, state string, arrivals bigint, median_age double, male_pct double, "
    "female_pct double, veteran_pct double, foreigner_pct double, small_airport bigint, "
    "medium_airport bigint, large_airport bigint, avg_temp double"
)
