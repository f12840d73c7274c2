"""US state names to two-letter postal codes.

The lookup runs as a literal map expression (or a broadcast join against a
states table), never as a row-at-a-time Python function.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalake.operators.dimensions import broadcast_if_small

# The 50 states, the District of Columbia and the territories American Samoa,
# Guam, Northern Mariana Islands, Palau, Puerto Rico and the Virgin Islands,
# each with its USPS two-letter code (57 entries, alphabetical by name).
US_STATE_CODES: dict[str, str] = {
    "Alabama": "AL",
    "Alaska": "AK",
    "American Samoa": "AS",
    "Arizona": "AZ",
    "Arkansas": "AR",
    "California": "CA",
    "Colorado": "CO",
    "Connecticut": "CT",
    "Delaware": "DE",
    "District of Columbia": "DC",
    "Florida": "FL",
    "Georgia": "GA",
    "Guam": "GU",
    "Hawaii": "HI",
    "Idaho": "ID",
    "Illinois": "IL",
    "Indiana": "IN",
    "Iowa": "IA",
    "Kansas": "KS",
    "Kentucky": "KY",
    "Louisiana": "LA",
    "Maine": "ME",
    "Maryland": "MD",
    "Massachusetts": "MA",
    "Michigan": "MI",
    "Minnesota": "MN",
    "Mississippi": "MS",
    "Missouri": "MO",
    "Montana": "MT",
    "Nebraska": "NE",
    "Nevada": "NV",
    "New Hampshire": "NH",
    "New Jersey": "NJ",
    "New Mexico": "NM",
    "New York": "NY",
    "North Carolina": "NC",
    "North Dakota": "ND",
    "Northern Mariana Islands": "MP",
    "Ohio": "OH",
    "Oklahoma": "OK",
    "Oregon": "OR",
    "Palau": "PW",
    "Pennsylvania": "PA",
    "Puerto Rico": "PR",
    "Rhode Island": "RI",
    "South Carolina": "SC",
    "South Dakota": "SD",
    "Tennessee": "TN",
    "Texas": "TX",
    "Utah": "UT",
    "Vermont": "VT",
    "Virgin Islands": "VI",
    "Virginia": "VA",
    "Washington": "WA",
    "West Virginia": "WV",
    "Wisconsin": "WI",
    "Wyoming": "WY",
}


class UnknownStateError(ValueError):
    """A state name has no two-letter code."""


def state_code_map(mapping: dict[str, str] | None = None) -> Column:
    """The name-to-code lookup as a literal map column (folded once by Catalyst)."""
    items = (mapping or US_STATE_CODES).items()
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(items)])


def abbreviate_state(
    c: str | Column, mapping: dict[str, str] | None = None, strict: bool = True
) -> Column:
    """Exact state name to its code.

    With ``strict`` (the default) an unknown or null name fails the job, naming
    the value; otherwise it gives null.
    """
    name = F.col(c) if isinstance(c, str) else c
    code = F.try_element_at(state_code_map(mapping), name)
    if not strict:
        return code
    message = F.concat(F.lit("no state code for state name: "), F.coalesce(name, F.lit("NULL")))
    return F.when(code.isNull(), F.raise_error(message)).otherwise(code)


def abbreviate_with_table(
    df: DataFrame,
    column: str,
    states: DataFrame,
    strict: bool = True,
) -> DataFrame:
    """Replace ``column`` (a state name) by its code from a states table.

    ``states`` has ``state_name`` and ``state_code``; it is one row per state,
    so after its size is measured it is broadcast.  The replaced column keeps
    its position.
    With ``strict`` an unmatched or null name fails the job.
    """
    lookup = broadcast_if_small(
        states.select(
            F.col("state_name").alias("__state_name"), F.col("state_code").alias("__state_code")
        ).dropDuplicates(["__state_name"])
    )
    joined = df.join(lookup, df[column] == lookup["__state_name"], "left")
    code = F.col("__state_code")
    if strict:
        message = F.concat(
            F.lit("no state code for state name: "), F.coalesce(F.col(column), F.lit("NULL"))
        )
        code = F.when(code.isNull(), F.raise_error(message)).otherwise(code)
    out = [code.alias(column) if c == column else F.col(c) for c in df.columns]
    return joined.select(*out)
