"""Shared inputs of the analytics jobs, built lazily from the raw deliveries.

Each property is a DataFrame in lake-table form.  A code-list dimension (ports,
countries, visa types) is read and key-checked when a job first uses it; it comes
back deduplicated and marked for broadcast when its measured size allows it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from arrivalake.operators.dimensions import broadcast_if_small, key_check, keyed_dimension
from arrivalake.plans import tables
from arrivalake.sources.lake import scan_table
from arrivalake.sources.raw import RawSource, raw_source, read_raw


@dataclass(frozen=True)
class LakeTables:
    """Run analytics over a built lake instead of the raw deliveries.

    The fact and the five dimensions are read from ``lake_root`` (month
    filters on the fact prune partition folders); inputs the lake does not
    hold (visa categories, raw-only arrival columns) come from ``raw``.
    """

    lake_root: str
    raw: str | RawSource


class StarInputs:
    """The star schema's tables, derived from raw inputs or read from a built lake."""

    def __init__(self, spark: SparkSession, source: str | RawSource | LakeTables):
        self.spark = spark
        self.lake_root = source.lake_root if isinstance(source, LakeTables) else None
        self.source = raw_source(source.raw if isinstance(source, LakeTables) else source)

    def lake(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.lake_root, name)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source, name)

    @cached_property
    def arrivals(self) -> DataFrame:
        """The arrivals fact: one row per raw arrival record."""
        if self.lake_root:
            return self.lake("immigration")
        return tables.immigration_rows(self.raw("i94_arrivals"))

    _DIMENSION_SOURCES = {"port": "port_codes", "countries": "country_codes", "visa_types": "visa_types"}

    def _dimension_input(self, name: str) -> DataFrame:
        select, _keys = tables.DIMENSION_KEYS[name]
        return select(self.raw(self._DIMENSION_SOURCES[name]))

    def _dimension(self, name: str) -> DataFrame:
        keys = tables.DIMENSION_KEYS[name][1]
        rows = self._dimension_input(name)
        return keyed_dimension(rows, key_check(rows, keys), keys, name)

    @cached_property
    def ports(self) -> DataFrame:
        # Lake dimensions were key-checked when built; only their size is measured.
        if self.lake_root:
            return broadcast_if_small(self.lake("port"))
        return self._dimension("port")

    @cached_property
    def countries(self) -> DataFrame:
        if self.lake_root:
            return broadcast_if_small(self.lake("countries"))
        return self._dimension("countries")

    @cached_property
    def visa_types(self) -> DataFrame:
        return self._dimension("visa_types")

    @cached_property
    def temperature(self) -> DataFrame:
        if self.lake_root:
            return self.lake("temperature")
        return tables.temperature_rows(self.raw("city_temperature"))

    @cached_property
    def airports(self) -> DataFrame:
        if self.lake_root:
            return self.lake("airport")
        return tables.airport_rows(self.raw("airport_codes"))

    @cached_property
    def demographics(self) -> DataFrame:
        if self.lake_root:
            return self.lake("demographics")
        raw = self.raw("city_demographics")
        states = self.raw("us_states")
        tables.check_state_names(raw, states)
        return tables.demographics_rows(raw, states)

