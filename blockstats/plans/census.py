"""Census panel: six land-use census tables to one wide row per block-year.

The four long tables are aggregated by (block_id, census_year) with strict sums, pivoting a
category into columns in the same single aggregate (conditional strict sums, which combine
map-side). The two wide tables keep one row per input row with their measures renamed. The
six parts are then joined on the two keys: left joins from the café table by default, or a
full outer chain over every block-year. Every aggregated part comes out hash-partitioned on
(block_id, census_year), which is the join's own key order, so the joins add no shuffle of
those parts. Block 0, the city-wide pseudo-block, is filtered before aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockstats.functions import category_slug, composite_key, strict_sum, strict_sum_where
from blockstats.functions.names import clean_names, panel_name
from blockstats.sources.csv import csv_sink
from blockstats.sources.store import table_store
from blockstats.sources.tables import read_table
from blockstats.session import product_path

KEYS = ["block_id", "census_year"]
CAFE_PREFIX, CAFE_SEPARATORS = "cafe_restaurant_", [" - "]
DWELLING_PREFIX, PARKING_PREFIX, TYPE_SEPARATORS = "dwelling_", "parking_n_", [" ", "/"]
# The three dwelling and parking types the panel keeps; other types count in no column.
KEPT_DWELLINGS = ["dwelling_house_townhouse", "dwelling_residential_apartments", "dwelling_student_apartments"]
KEPT_PARKING = ["parking_n_commercial", "parking_n_private", "parking_n_residential"]
# Columns of the wide tables that are not measures: the keys, the area name and the block total.
WIDE_DROPPED = {
    "establishments": ["clue_small_area", "total_establishments_in_block"],
    "floor_space": ["clue_small_area", "total_space_in_block"],
}
CENSUS_TABLES = ["cafes", "bars", "dwellings", "car_parks", "establishments", "floor_space"]
# Census years the extract keeps: 2013 to 2019.
EXTRACT_AFTER, EXTRACT_BEFORE = 2012, 2020


def _not_block_zero(df: DataFrame) -> DataFrame:
    return df.where(F.col("block_id") != 0)


def seating_types(cafes: DataFrame) -> list[str]:
    """Column names for every seating type found (the pivot's discovered values).

    One distinct-aggregate job; the result has one row per category, not per venue.
    """
    slug = category_slug("seating_type", CAFE_PREFIX, CAFE_SEPARATORS)
    return sorted(r[0] for r in cafes.select(slug.alias("s")).where(F.col("s").isNotNull()).distinct().collect())


def pivot_strict_sums(df: DataFrame, slug, value: str, names: Sequence[str]) -> DataFrame:
    """One row per block-year; one strict-sum column per category name."""
    tagged = df.withColumn("_slug", slug)
    return tagged.groupBy(*KEYS).agg(*[strict_sum_where(F.col("_slug") == F.lit(n), value).alias(n) for n in names])


def cafe_seats(cafes: DataFrame, names: Sequence[str] | None = None, drop_block_zero: bool = False) -> DataFrame:
    """Seats per block-year, one strict-sum column per seating type found in the whole table."""
    names = list(names) if names is not None else seating_types(cafes)
    rows = _not_block_zero(cafes) if drop_block_zero else cafes
    return pivot_strict_sums(rows, category_slug("seating_type", CAFE_PREFIX, CAFE_SEPARATORS), "number_of_seats", names)


def bar_capacity(bars: DataFrame, drop_block_zero: bool = False) -> DataFrame:
    """Patron capacity per block-year (strict sum)."""
    rows = _not_block_zero(bars) if drop_block_zero else bars
    return rows.groupBy(*KEYS).agg(strict_sum("number_of_patrons").alias("bar_pub_patron_limit"))


def dwelling_stock(dwellings: DataFrame, drop_block_zero: bool = False) -> DataFrame:
    """Dwellings per block-year for the three kept types; other types give a row of nulls."""
    rows = _not_block_zero(dwellings) if drop_block_zero else dwellings
    return pivot_strict_sums(rows, category_slug("dwelling_type", DWELLING_PREFIX, TYPE_SEPARATORS),
                             "dwelling_number", KEPT_DWELLINGS)


def parking_stock(car_parks: DataFrame, drop_block_zero: bool = False) -> DataFrame:
    """Off-street spaces per block-year for the three kept parking types."""
    rows = _not_block_zero(car_parks) if drop_block_zero else car_parks
    return pivot_strict_sums(rows, category_slug("parking_type", PARKING_PREFIX, TYPE_SEPARATORS),
                             "parking_spaces", KEPT_PARKING)


def wide_measure_names(columns: Sequence[str], table: str) -> list[tuple[str, str]]:
    """(source column, panel column) for each measure of a wide table, in panel-name order."""
    cleaned = clean_names(columns)
    dropped = set(KEYS) | set(WIDE_DROPPED[table])
    pairs = [(src, panel_name(table, name)) for src, name in zip(columns, cleaned) if name not in dropped]
    return sorted(pairs, key=lambda p: p[1])


def _key_columns(df: DataFrame) -> list:
    cleaned = dict(zip(clean_names(df.columns), df.columns))
    return [F.col(f"`{cleaned[k]}`").alias(k) for k in KEYS]


def _wide_mix(df: DataFrame, table: str, drop_block_zero: bool) -> DataFrame:
    out = df.select(*_key_columns(df),
                    *[F.col(f"`{src}`").alias(dst) for src, dst in wide_measure_names(df.columns, table)])
    return _not_block_zero(out) if drop_block_zero else out


def business_mix(establishments: DataFrame, drop_block_zero: bool = False) -> DataFrame:
    """Industry counts renamed to ``services_*``; one output row per input row, no aggregation."""
    return _wide_mix(establishments, "establishments", drop_block_zero)


def floor_space_mix(floor_space: DataFrame, drop_block_zero: bool = False) -> DataFrame:
    """Floor areas renamed to ``m2_*``; one output row per input row, no aggregation."""
    return _wide_mix(floor_space, "floor_space", drop_block_zero)


def panel_parts(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """The six panel parts, block 0 removed before aggregation (café columns found on all rows)."""
    names = seating_types(tables["cafes"])
    return [
        cafe_seats(tables["cafes"], names, drop_block_zero=True),
        bar_capacity(tables["bars"], drop_block_zero=True),
        dwelling_stock(tables["dwellings"], drop_block_zero=True),
        parking_stock(tables["car_parks"], drop_block_zero=True),
        business_mix(tables["establishments"], drop_block_zero=True),
        floor_space_mix(tables["floor_space"], drop_block_zero=True),
    ]


def census_panel(tables: dict[str, DataFrame], anchor: str | None = "cafes") -> DataFrame:
    """The wide block-year panel.

    ``anchor='cafes'`` keeps the café block-years and left-joins the rest; ``anchor=None``
    keeps every block-year of any table (full outer joins). Repeated block-years of the wide
    tables multiply rows. Every null becomes 0; columns are the keys, the measures in
    code-point order and ``block_year``.
    """
    parts = panel_parts(tables)
    how = "left" if anchor == "cafes" else "full"
    if anchor not in ("cafes", None):
        raise ValueError("anchor is 'cafes' or None")
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.join(part, KEYS, how)
    measures = sorted(c for c in joined.columns if c not in KEYS)
    return joined.fillna(0).select(*KEYS, *measures, composite_key(*KEYS).alias("block_year"))


def census_extract(panel: DataFrame, after: int = EXTRACT_AFTER, before: int = EXTRACT_BEFORE) -> DataFrame:
    """The panel for census years strictly between ``after`` and ``before``."""
    return panel.where((F.col("census_year") > after) & (F.col("census_year") < before))


def header_names(tables: dict[str, DataFrame]) -> list[tuple[str, int, str, str, str]]:
    """(table, position, header, clean name, panel name) for the two wide tables' headers."""
    rows = []
    for table in ("establishments", "floor_space"):
        headers = tables[table].columns
        for i, (src, name) in enumerate(zip(headers, clean_names(headers)), start=1):
            rows.append((table, i, src, name, panel_name(table, name)))
    return rows


# --- jobs over a folder of tables ---------------------------------------------------------

REQUIRED = {
    "cafes": ["block_id", "census_year", "seating_type", "number_of_seats"],
    "bars": ["block_id", "census_year", "number_of_patrons"],
    "dwellings": ["block_id", "census_year", "dwelling_type", "dwelling_number"],
    "car_parks": ["block_id", "census_year", "parking_type", "parking_spaces"],
}


def _cleaned_keys(df: DataFrame, table: str) -> DataFrame:
    missing = [k for k in KEYS if k not in clean_names(df.columns)]
    if missing:
        from blockstats.sources.tables import MissingColumnsError
        raise MissingColumnsError(f"{table} is missing declared columns: {', '.join(missing)}")
    return df


# Measures of the year-on-year change table: (table, value column, output name).
CHANGE_MEASURES = [("dwellings", "dwelling_number", "dwellings"), ("car_parks", "parking_spaces", "parking_spaces"),
                   ("cafes", "number_of_seats", "cafe_seats")]


def block_year_change(tables: dict[str, DataFrame]) -> DataFrame:
    """Dwellings, off-street parking spaces and cafe seats per block and census year, each with its
    change since the block's previous census year, to show where supply grew.

    Totals cover every type (missing values add nothing; all missing gives a missing total). A
    block-year is present when any of the three tables lists it. The previous year is the block's
    nearest earlier census year in that union; changes are missing on a block's first year or
    when either total is missing. Each total is one partially combined aggregate; the union is a
    full join on the two keys and the comparison a window per block, whose rows are bounded by the
    number of census years.
    """
    parts = []
    for table, value, name in CHANGE_MEASURES:
        df = _not_block_zero(tables[table]).where(F.col("census_year").isNotNull())
        parts.append(df.groupBy(*KEYS).agg(F.sum(value).alias(name)))
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.join(part, KEYS, "full")
    w = Window.partitionBy("block_id").orderBy("census_year")
    changes = []
    for _, _, name in CHANGE_MEASURES:
        changes += [F.col(name), (F.col(name) - F.lag(name).over(w)).alias(f"{name}_change")]
    return joined.select(*KEYS, F.lag("census_year").over(w).alias("previous_year"), *changes)


def block_year_change_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {table: read_table(spark, tables_dir, table, ["block_id", "census_year", value])
              for table, value, _ in CHANGE_MEASURES}
    return block_year_change(tables)


def census_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The six census tables, with required columns checked on read."""
    out = {name: read_table(spark, tables_dir, name, cols) for name, cols in REQUIRED.items()}
    for name in ("establishments", "floor_space"):
        out[name] = _cleaned_keys(read_table(spark, tables_dir, name, []), name)
    return out


def cafe_seats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cafe_seats(read_table(spark, tables_dir, "cafes", REQUIRED["cafes"]))


def bar_capacity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_capacity(read_table(spark, tables_dir, "bars", REQUIRED["bars"]))


def dwelling_stock_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwelling_stock(read_table(spark, tables_dir, "dwellings", REQUIRED["dwellings"]))


def parking_stock_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parking_stock(read_table(spark, tables_dir, "car_parks", REQUIRED["car_parks"]))


def business_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_mix(census_tables(spark, tables_dir)["establishments"])


def floor_space_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return floor_space_mix(census_tables(spark, tables_dir)["floor_space"])


def census_panel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The café-anchored panel, stored as a typed table under the shared folder."""
    panel = census_panel(census_tables(spark, tables_dir))
    return table_store(panel, product_path(spark, tables_dir, "census", "census_panel"))


def census_panel_unanchored_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census_panel(census_tables(spark, tables_dir), anchor=None)


def census_extract_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2013-2019 extract, also written as a numbered CSV ordered by block then year."""
    extract = table_store(census_extract(census_panel(census_tables(spark, tables_dir))),
                          product_path(spark, tables_dir, "census", "census_extract"))
    csv_sink(extract, product_path(spark, tables_dir, "census", "census_extract_csv"), order_by=KEYS)
    return extract


def census_panel_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole census job: checked reads, the stored panel and the numbered extract CSV.

    Each output is replaced whole on a rerun. Returns the stored panel.
    """
    out = out_dir or product_path(spark, tables_dir, "census_run")
    panel = table_store(census_panel(census_tables(spark, tables_dir)), f"{out}/census_panel")
    csv_sink(census_extract(panel), f"{out}/census_extract_csv", order_by=KEYS)
    return panel


def clean_names_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header cleaning of the two wide tables, as a table (built from their schemas)."""
    tables = {name: read_table(spark, tables_dir, name, []) for name in ("establishments", "floor_space")}
    return spark.createDataFrame(
        header_names(tables),
        "table_name string, position int, source_header string, clean_name string, panel_name string")


# --- reference SQL (DuckDB) ---------------------------------------------------------------

# Seating-type columns the given cafe tables yield.
CAFE_COLUMNS = ["cafe_restaurant_seats_indoor", "cafe_restaurant_seats_outdoor", "cafe_restaurant_seats_outdoor_covered"]
# Industry columns of the establishments table and use columns of the floor-space table.
INDUSTRY_COLUMNS = [
    "accommodation", "admin_and_support_services", "agriculture_and_mining", "arts_and_recreation_services",
    "business_services", "construction", "education_and_training", "finance_and_insurance",
    "food_and_beverage_services", "health_care_and_social_assistance", "information_media_and_telecommunications",
    "manufacturing", "other_services", "personal_services_and_repair_services", "public_administration_and_safety",
    "real_estate_services", "retail_trade", "transport_postal_and_storage", "wholesale_trade",
]
FLOOR_USE_COLUMNS = [
    "commercial_accommodation", "common_area", "community_use", "educational_research",
    "entertainment_recreation_indoor", "hospital_clinic", "house_townhouse", "institutional_accommodation",
    "manufacturing", "office", "parking_commercial", "parking_private", "residential_apartment", "retail_shop",
    "retail_showroom", "storage", "student_accommodation", "unoccupied_under_construction", "unoccupied_unused",
    "workshop_studio",
]


def _strict_cells(slug: str, value: str, names: Sequence[str]) -> str:
    return ",\n".join(
        f"CASE WHEN count(CASE WHEN {slug} = '{n}' THEN {value} END) = count(CASE WHEN {slug} = '{n}' THEN 1 END)"
        f" THEN CAST(sum(CASE WHEN {slug} = '{n}' THEN {value} END) AS BIGINT) END AS {n}" for n in names)


CAFE_SEATS_SQL = f"""
SELECT block_id, census_year,
{_strict_cells("s", "number_of_seats", CAFE_COLUMNS)}
FROM (SELECT *, 'cafe_restaurant_' || replace(lower(seating_type), ' - ', '_') AS s FROM cafes) c
GROUP BY block_id, census_year
"""

BAR_CAPACITY_SQL = """
SELECT block_id, census_year,
       CASE WHEN count(number_of_patrons) = count(*) THEN CAST(sum(number_of_patrons) AS BIGINT) END
           AS bar_pub_patron_limit
FROM bars GROUP BY block_id, census_year
"""

DWELLING_STOCK_SQL = f"""
SELECT block_id, census_year,
{_strict_cells("s", "dwelling_number", KEPT_DWELLINGS)}
FROM (SELECT *, 'dwelling_' || replace(replace(lower(dwelling_type), ' ', '_'), '/', '_') AS s FROM dwellings) d
GROUP BY block_id, census_year
"""

PARKING_STOCK_SQL = f"""
SELECT block_id, census_year,
{_strict_cells("s", "parking_spaces", KEPT_PARKING)}
FROM (SELECT *, 'parking_n_' || replace(replace(lower(parking_type), ' ', '_'), '/', '_') AS s FROM car_parks) p
GROUP BY block_id, census_year
"""

_BUSINESS_RENAMES = [(c, panel_name("establishments", c)) for c in INDUSTRY_COLUMNS]
_FLOOR_RENAMES = [(c, panel_name("floor_space", c)) for c in FLOOR_USE_COLUMNS]

BUSINESS_MIX_SQL = "SELECT block_id, census_year, " + ", ".join(
    f"{a} AS {b}" for a, b in sorted(_BUSINESS_RENAMES, key=lambda p: p[1])) + " FROM establishments"

FLOOR_SPACE_MIX_SQL = "SELECT block_id, census_year, " + ", ".join(
    f"{a} AS {b}" for a, b in sorted(_FLOOR_RENAMES, key=lambda p: p[1])) + " FROM floor_space"

PANEL_MEASURES = sorted(["bar_pub_patron_limit", *CAFE_COLUMNS, *KEPT_DWELLINGS, *KEPT_PARKING,
                         *[b for _, b in _BUSINESS_RENAMES], *[b for _, b in _FLOOR_RENAMES]])


def _panel_sql(join: str) -> str:
    parts = [CAFE_SEATS_SQL, BAR_CAPACITY_SQL, DWELLING_STOCK_SQL, PARKING_STOCK_SQL, BUSINESS_MIX_SQL,
             FLOOR_SPACE_MIX_SQL]
    ctes = ",\n".join(f"p{i} AS (SELECT * FROM ({sql}) x WHERE block_id <> 0)" for i, sql in enumerate(parts))
    joins = " ".join(f"{join} JOIN p{i} USING (block_id, census_year)" for i in range(1, 6))
    cols = ", ".join(f"CAST(coalesce({m}, 0) AS BIGINT) AS {m}" for m in PANEL_MEASURES)
    return (f"WITH {ctes}\nSELECT block_id, census_year, {cols},\n"
            f"CAST(block_id AS VARCHAR) || '_' || CAST(census_year AS VARCHAR) AS block_year\n"
            f"FROM p0 {joins}")


CENSUS_PANEL_SQL = _panel_sql("LEFT")
CENSUS_PANEL_UNANCHORED_SQL = _panel_sql("FULL OUTER")
CENSUS_EXTRACT_SQL = f"SELECT * FROM ({CENSUS_PANEL_SQL}) p WHERE census_year > 2012 AND census_year < 2020"

BLOCK_YEAR_CHANGE_SQL = """
WITH d AS (SELECT block_id, census_year, CAST(sum(dwelling_number) AS BIGINT) AS dwellings FROM dwellings
           WHERE block_id <> 0 AND census_year IS NOT NULL GROUP BY 1, 2),
     p AS (SELECT block_id, census_year, CAST(sum(parking_spaces) AS BIGINT) AS parking_spaces FROM car_parks
           WHERE block_id <> 0 AND census_year IS NOT NULL GROUP BY 1, 2),
     c AS (SELECT block_id, census_year, CAST(sum(number_of_seats) AS BIGINT) AS cafe_seats FROM cafes
           WHERE block_id <> 0 AND census_year IS NOT NULL GROUP BY 1, 2),
     j AS (SELECT * FROM d FULL OUTER JOIN p USING (block_id, census_year)
                          FULL OUTER JOIN c USING (block_id, census_year))
SELECT block_id, census_year,
       lag(census_year) OVER w AS previous_year,
       dwellings, dwellings - lag(dwellings) OVER w AS dwellings_change,
       parking_spaces, parking_spaces - lag(parking_spaces) OVER w AS parking_spaces_change,
       cafe_seats, cafe_seats - lag(cafe_seats) OVER w AS cafe_seats_change
FROM j
WINDOW w AS (PARTITION BY block_id ORDER BY census_year)
"""
