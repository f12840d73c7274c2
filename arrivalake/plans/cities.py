"""Jobs that link city names across sources, and visitors to the cities they entered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivalake.functions.codes import int_code, region_suffix
from arrivalake.plans import sql_blocks as _sql
from arrivalake.plans.inputs import StarInputs
from arrivalake.plans.reports import count_by
from arrivalake.plans.star import with_port, with_visa_category
from arrivalake.session import scratch_path
from arrivalake.sources.batches import latest_versions
from arrivalake.sources.lake import write_table
from arrivalake.sources.raw import RawSource

#: Day 0 of the arrival and departure dates.
DAY_ZERO = "1960-01-01"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a Parquet table at ``path`` and read back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def city_key(name: Column) -> Column:
    """A city name in lower case, without outer and repeated white space."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def city_dimension(spark: SparkSession, source: str | RawSource, table: str | None = None) -> DataFrame:
    """One row per port city and state with its spelling in each other table.

    Names are matched by ``city_key``; of several spellings the smallest is given.
    Arrivals are counted per port code before any join.
    """
    s = StarInputs(spark, source)
    per_port = count_by(s.arrivals, ["entry_port_code"])
    ports = s.ports.where(F.col("state").isNotNull())
    cities = (
        ports.join(per_port, ports["port_code"] == per_port["entry_port_code"], "left")
        .groupBy(city_key(F.col("city")).alias("city_key"), "state")
        .agg(F.count(F.lit(1)).alias("ports"), F.coalesce(F.sum("arrivals"), F.lit(0)).cast("long").alias("arrivals"))
    )

    def spelling(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return df.withColumn("city_key", city_key(F.col("city"))).groupBy("city_key", *keys).agg(F.min("city").alias(name))

    linked = (
        cities.join(spelling(s.demographics, ["state"], "demographics_city"), ["city_key", "state"], "left")
        .join(spelling(s.airports, ["state"], "airport_city"), ["city_key", "state"], "left")
        .join(spelling(s.temperature, [], "temperature_city"), ["city_key"], "left")
        .select("city_key", "state", "ports", "arrivals", "demographics_city", "airport_city", "temperature_city")
    )
    return written(linked, table or scratch_path(spark, "city_dimension"))


def degrees(text: Column) -> Column:
    """'32.95N' and '96.70W' as signed degrees; null when unreadable."""
    size = F.regexp_extract(text, r"^([0-9.]+)[NSEW]$", 1).try_cast("double")
    return F.when(F.right(text, F.lit(1)).isin("S", "W"), -size).otherwise(size)


def distance_rank(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Grows with the great-circle distance of two points: the squared half chord."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    half = lambda d: F.pow(F.sin(d / 2), F.lit(2.0))
    return half(lat_a - lat_b) + F.cos(lat_a) * F.cos(lat_b) * half(lon_a - lon_b)


def temperature_by_city_state(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Mean temperature per US city and state.

    The temperature file has no states, so each station takes the state of the
    nearest airport of its city's name.  Readings are summed per station first; only
    the stations meet the airports.
    """
    s = StarInputs(spark, source)
    stations = (
        s.raw("city_temperature")
        .where(F.col("Country") == "United States")
        .groupBy(F.trim("City").alias("city"), "Latitude", "Longitude")
        .agg(F.count("AverageTemperature").alias("n"), F.sum("AverageTemperature").alias("total"))
    )
    place = F.split("coordinates", ",")
    airports = s.raw("airport_codes").where("iso_country = 'US'").select(
        "municipality", "ident", "iso_region",
        F.trim(F.get(place, F.lit(1))).try_cast("double").alias("lat"),
        F.trim(F.get(place, F.lit(0))).try_cast("double").alias("lon"),
    )
    rank = distance_rank(degrees(F.col("Latitude")), degrees(F.col("Longitude")), F.col("lat"), F.col("lon"))
    nearest = F.min(F.when(F.col("ident").isNotNull(), F.struct(F.coalesce(rank, F.lit(2.0)), "ident", "iso_region")))
    placed = (
        stations.join(airports, F.col("city") == F.col("municipality"), "left")
        .groupBy("city", "Latitude", "Longitude", "n", "total")
        .agg(region_suffix(nearest["iso_region"]).alias("state"))
    )
    return placed.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("n").cast("long").alias("readings"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("avg_temp"),
    )


def visitors_present_by_day(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Visitors in the country on each day, by the city they entered.

    Arrivals and departures are first counted per city and day; a running total over
    those days (at most one row per calendar day and city) gives who is present, and
    each stretch without a change is then laid out day by day.
    """
    s = StarInputs(spark, source)
    raw = s.raw("i94_arrivals")
    last_day = raw.agg(F.max(int_code("arrdate"))).first()[0]
    current = latest_versions(raw.select("cicid", "dtadfile", "i94port", "arrdate", "depdate"), ["cicid"], "dtadfile")
    stays = current.where("arrdate IS NOT NULL AND (depdate IS NULL OR depdate >= arrdate)").select(
        F.col("i94port").alias("entry_port_code"), int_code("arrdate").alias("from"), int_code("depdate").alias("to")
    )
    stayed = F.col("to").isNull()
    arrive = F.struct(F.col("from").alias("day"), F.lit(1).alias("people"), stayed.cast("int").alias("open"))
    leave = F.struct((F.col("to") + 1).alias("day"), F.lit(-1).alias("people"), F.lit(0).alias("open"))
    changes = (
        stays.select("entry_port_code", F.inline(F.when(stayed, F.array(arrive)).otherwise(F.array(arrive, leave))))
        .groupBy("entry_port_code", "day")
        .agg(F.sum("people").alias("people"), F.sum("open").alias("open"))
    )
    by_city = with_port(changes, s.ports).groupBy("city", "state", "day").agg(
        F.sum("people").alias("people"), F.sum("open").alias("open")
    )
    in_order = Window.partitionBy("city", "state").orderBy("day")
    until = F.least(F.lead("day").over(in_order) - 1, F.lit(last_day).cast("int"))
    stretches = by_city.select(
        "city", "state", "day", until.alias("until"),
        F.sum("people").over(in_order).alias("present"), F.sum("open").over(in_order).alias("undeparted"),
    ).where("present > 0 AND day <= until")
    return stretches.select(
        F.explode(F.sequence("day", "until")).alias("day"), "city", "state", "present", "undeparted"
    ).select(F.date_add(F.lit(DAY_ZERO).cast("date"), F.col("day")).alias("date"), "city", "state", "present", "undeparted")


#: Grouping columns of each level, from coarse to fine.
CUBE_LEVELS = {
    "time_level": {"all": [], "year": ["entry_year"], "month": ["entry_year", "entry_month"]},
    "place_level": {"all": [], "state": ["state"], "city": ["state", "city"]},
    "visa_level": {"all": [], "category": ["visa_category"]},
}


CUBE_COLUMNS = ["entry_year", "entry_month", "state", "city", "visa_category"]


def subtotals(rows: DataFrame, *measures: Column) -> DataFrame:
    """``measures`` at every combination of time, place and visa level; coarser levels leave their columns null."""
    time, place, visa = (levels.values() for levels in CUBE_LEVELS.values())
    sets = [[F.col(c) for c in t + p + v] for t in time for p in place for v in visa]

    def level(name: str) -> Column:
        coarse, *finer = CUBE_LEVELS[name].items()
        out = F.lit(coarse[0])
        for label, keys in finer:
            out = F.when(F.grouping(keys[-1]) == 0, F.lit(label)).otherwise(out)
        return out.alias(name)

    return rows.groupingSets(sets, *CUBE_COLUMNS).agg(*map(level, CUBE_LEVELS), *measures)


def finest_groups(s: StarInputs) -> DataFrame:
    """Arrivals ``n`` per finest group of the cube, and ``alone``: its records that lie in no other.

    The rest have a row for each record and group, with the record's ``id``.
    """
    # Records are brought together once, before the dimensions widen their rows.
    together = s.arrivals.select("cicid", "entry_year", "entry_month", "entry_port_code", "visatype").repartition("cicid")
    rows = with_visa_category(with_port(together, s.ports), s.visa_types)
    records = rows.groupBy(*CUBE_COLUMNS, "cicid").agg(F.count(F.lit(1)).alias("n"))
    alone = F.count(F.lit(1)).over(Window.partitionBy("cicid")) == 1
    return (
        records.withColumn("alone", alone & F.col("cicid").isNotNull())
        .groupBy(*CUBE_COLUMNS, F.when(~F.col("alone"), F.col("cicid")).alias("id"))
        .agg(F.sum("n").alias("n"), F.count_if("alone").alias("alone"))
    )


def arrivals_cube(spark: SparkSession, source: str | RawSource, table: str | None = None) -> DataFrame:
    """Arrivals and distinct records at every combination of time, place and visa level.

    A record whose rows all lie in one finest group counts once at every level, so such
    records are counted before the subtotals.  Only the ids of the others are carried
    through them, to be told apart at each level.
    """
    cube = subtotals(
        finest_groups(StarInputs(spark, source)), F.sum("n").cast("long").alias("arrivals"), (F.sum("alone") + F.count_distinct("id")).alias("records")
    )
    return written(cube.select(*CUBE_LEVELS, *CUBE_COLUMNS, "arrivals", "records"), table or scratch_path(spark, "arrivals_cube"))


# Result SQL (DuckDB) for these jobs, over the raw inputs as views.

_KEY_SQL = r"trim(regexp_replace(lower(city), '\s+', ' ', 'g'))"

CITY_DIMENSION_SQL = f"""WITH {_sql.ARRIVALS_AT_PORT_SQL},{_sql.DEMOGRAPHIC_PROFILES_SQL},{_sql.AIRPORT_SUMMARY_SQL},
{_sql.US_TEMPERATURE_SQL.strip()},
keyed AS (SELECT {_KEY_SQL} AS city_key, state, port_code FROM port WHERE state IS NOT NULL),
cities AS (
  SELECT city_key, state, count(DISTINCT port_code) AS ports, count(a.cicid) AS arrivals
  FROM keyed LEFT JOIN arrivals a ON a.entry_port_code = port_code GROUP BY city_key, state)
SELECT c.*,
       (SELECT min(city) FROM demographics d WHERE {_KEY_SQL} = c.city_key AND d.state = c.state) AS demographics_city,
       (SELECT min(city) FROM airport d WHERE {_KEY_SQL} = c.city_key AND d.state = c.state) AS airport_city,
       (SELECT min(city) FROM temperature d WHERE {_KEY_SQL} = c.city_key) AS temperature_city
FROM cities c"""

TEMPERATURE_BY_CITY_STATE_SQL = r"""
WITH stations AS (
  SELECT trim(City) AS city, Latitude, Longitude, count(AverageTemperature) AS n, sum(AverageTemperature) AS total,
         CAST(regexp_extract(Latitude, '[0-9.]+') AS DOUBLE) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
         CAST(regexp_extract(Longitude, '[0-9.]+') AS DOUBLE) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
  FROM city_temperature WHERE Country = 'United States' GROUP BY ALL),
airports AS (
  SELECT municipality, ident, iso_region, CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS a_lat,
         CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS a_lon
  FROM airport_codes WHERE iso_country = 'US'),
ranked AS (
  SELECT s.*, right(iso_region, 2) AS state, row_number() OVER (
    PARTITION BY city, Latitude, Longitude
    ORDER BY pow(sin(radians(lat - a_lat) / 2), 2)
             + cos(radians(lat)) * cos(radians(a_lat)) * pow(sin(radians(lon - a_lon) / 2), 2), ident) AS place
  FROM stations s LEFT JOIN airports ON municipality = city)
SELECT city, state, count(*) AS stations, CAST(sum(n) AS BIGINT) AS readings, sum(total) / nullif(sum(n), 0) AS avg_temp
FROM ranked WHERE place = 1 GROUP BY city, state"""

VISITORS_PRESENT_BY_DAY_SQL = f"""WITH {_sql.PORT_DIMENSION_SQL},
latest AS (SELECT DISTINCT ON (cicid) * FROM i94_arrivals ORDER BY cicid, dtadfile DESC NULLS LAST),
days AS (SELECT unnest(range(CAST(min(arrdate) AS BIGINT), CAST(max(arrdate) AS BIGINT) + 1)) AS day FROM i94_arrivals)
SELECT DATE '{DAY_ZERO}' + CAST(day AS INTEGER) AS date, p.city, p.state, count(*) AS present,
       count(*) FILTER (WHERE depdate IS NULL) AS undeparted
FROM days JOIN latest ON day >= arrdate AND day <= coalesce(depdate, day) AND arrdate <= coalesce(depdate, arrdate)
LEFT JOIN port p ON i94port = p.port_code
GROUP BY ALL"""

ARRIVALS_CUBE_SQL = f"""WITH {_sql.CATEGORIZED_ARRIVALS_SQL}
SELECT CASE WHEN grouping(entry_month) = 0 THEN 'month' WHEN grouping(entry_year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       CASE WHEN grouping(city) = 0 THEN 'city' WHEN grouping(state) = 0 THEN 'state' ELSE 'all' END AS place_level,
       CASE WHEN grouping(visa_category) = 0 THEN 'category' ELSE 'all' END AS visa_level,
       entry_year, entry_month, state, city, visa_category, count(*) AS arrivals, count(DISTINCT cicid) AS records
FROM categorized
GROUP BY GROUPING SETS ((), (entry_year), (entry_year, entry_month)), GROUPING SETS ((), (state), (state, city)),
         GROUPING SETS ((), (visa_category))"""
