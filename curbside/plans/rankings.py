"""Rankings and breakdowns of tickets by place, vehicle, rule and agency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import tickets
from curbside.functions.text import fold_spacing_and_case
from curbside.operators.counting import count_rows_by, share_within
from curbside.operators.linking import spelling_groups
from curbside.operators.ranking import rank_top, top_counted, top_counted_per_group, top_k
from curbside.plans import inputs


def _merged_top(spark: SparkSession, data_dir: str, key: str, k: int = 10) -> DataFrame:
    merged = inputs.merged_tickets(spark, data_dir).select(key)
    return top_k(merged, key, k, "tickets")


def top_violation_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten violation precincts with the most raw merged tickets; null is a group."""
    return _merged_top(spark, data_dir, "violation_precinct")


def top_issuer_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten issuer precincts with the most raw merged tickets; null is a group."""
    return _merged_top(spark, data_dir, "issuer_precinct")


def top_body_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vehicle body types with the most raw merged tickets; null is a group."""
    return _merged_top(spark, data_dir, "vehicle_body_type")


def _top_sql(key: str, k: int, count_name: str = "tickets", source: str = "merged", counted: str = "*") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY c DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank, {key}, c AS {count_name}
FROM (SELECT {key}, CAST(count({counted}) AS BIGINT) AS c FROM {source} GROUP BY {key})
QUALIFY rank <= {k}
"""


_MERGED_CTE = """
WITH merged AS (
  SELECT {cols} FROM summons_fy2016 UNION ALL SELECT {cols} FROM summons_fy2017
)
"""

TOP_VIOLATION_PRECINCTS_SQL = _MERGED_CTE.format(cols="violation_precinct") + _top_sql("violation_precinct", 10)
TOP_ISSUER_PRECINCTS_SQL = _MERGED_CTE.format(cols="issuer_precinct") + _top_sql("issuer_precinct", 10)
TOP_BODY_TYPES_SQL = _MERGED_CTE.format(cols="vehicle_body_type") + _top_sql("vehicle_body_type", 10)


def _cleaned_top(spark: SparkSession, data_dir: str, key: str, k: int, name: str) -> DataFrame:
    counts = inputs.cleaned_counts(spark, data_dir, key)
    return top_counted(counts.select(key, F.col("tickets").alias(name)), key, k, name)


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten streets with the most fines after cleaning; ``'unknown'`` can rank."""
    return _cleaned_top(spark, data_dir, "street_name", 10, "num_fines")


def top_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten violation descriptions with the most tickets after cleaning."""
    return _cleaned_top(spark, data_dir, "violation_description", 10, "ticket_count")


def top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five issuing agencies with the most tickets after cleaning."""
    return _cleaned_top(spark, data_dir, "issuing_agency", 5, "ticket_count")


def _filled_cte(fills: dict[str, str], keep: tuple[str, ...] = ()) -> str:
    """DuckDB CTEs ``merged`` and ``cleaned``: merged rows with columns filled, {column: default}."""
    cols = list(fills) + list(keep)
    sel = ", ".join([f"coalesce(CAST({c} AS VARCHAR), {d}) AS {c}" for c, d in fills.items()] + list(keep))
    return _MERGED_CTE.format(cols=", ".join(cols)) + f", cleaned AS (SELECT {sel} FROM merged)\n"


TOP_STREETS_SQL = _filled_cte({"street_name": "'unknown'"}) + _top_sql(
    "street_name", 10, "num_fines", "cleaned"
)
TOP_VIOLATIONS_SQL = _filled_cte({"violation_description": "'unknown'"}) + _top_sql(
    "violation_description", 10, "ticket_count", "cleaned"
)
TOP_AGENCIES_SQL = _filled_cte({"issuing_agency": "'unknown'"}) + _top_sql(
    "issuing_agency", 5, "ticket_count", "cleaned"
)


def top_streets_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten street keys with the most tickets, case and spacing folded."""
    merged = inputs.merged_tickets(spark, data_dir)
    keys = merged.select(fold_spacing_and_case("street_name").alias("street_key")).where(
        F.col("street_key").isNotNull()
    )
    return top_k(keys, "street_key", 10, "tickets")


TOP_STREETS_NORMALIZED_SQL = (
    _MERGED_CTE.format(cols="street_name")
    + """, keys AS (
  SELECT nullif(upper(trim(regexp_replace(street_name, '[\\s\\x0b\\x{85}\\p{Z}]+', ' ', 'g'))), '') AS street_key FROM merged
), kept AS (SELECT street_key FROM keys WHERE street_key IS NOT NULL)
"""
    + _top_sql("street_key", 10, "tickets", "kept")
)


def street_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every street key of the three extracts with the street it is a misspelled or shortened name of."""
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, ["street_name"])
    keys = rows.select(fold_spacing_and_case("street_name").alias("street_key")).where("street_key is not null")
    counts = keys.groupBy("street_key").agg(F.count(F.lit(1)).alias("tickets"))
    return spelling_groups(counts, "street_key", "tickets").withColumnRenamed("cluster_rows", "cluster_tickets")


def top_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty plates with the most tickets over all three years, and in how many extracts."""
    rows = inputs.tagged_extracts(spark, data_dir, tickets.ALL_EXTRACTS, ["plate_id"]).where(
        F.col("plate_id").isNotNull()
    )
    per_plate = rows.groupBy("plate_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct(tickets.SOURCE_COLUMN).cast("int").alias("extracts"),
    )
    ranked = rank_top(per_plate, [F.col("tickets").desc(), F.col("plate_id").asc()], 20)
    return ranked.select(F.col("rank").cast("int"), "plate_id", "tickets", "extracts")


TOP_PLATES_SQL = """
WITH t AS (
  SELECT plate_id, 'fy2015' AS s FROM summons_fy2015 UNION ALL
  SELECT plate_id, 'fy2016' FROM summons_fy2016 UNION ALL
  SELECT plate_id, 'fy2017' FROM summons_fy2017
), p AS (
  SELECT plate_id, CAST(count(*) AS BIGINT) AS tickets, CAST(count(DISTINCT s) AS INTEGER) AS extracts
  FROM t WHERE plate_id IS NOT NULL GROUP BY plate_id
)
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, plate_id ASC) AS INTEGER) AS rank, plate_id, tickets, extracts
FROM p QUALIFY rank <= 20
"""


def top_streets_per_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every precinct (text, ``'unknown'`` for missing), its five streets with the most fines."""
    counts = inputs.cleaned_counts(spark, data_dir, "violation_precinct", "street_name")
    return top_counted_per_group(counts, "violation_precinct", "street_name", 5, "tickets")


TOP_STREETS_PER_PRECINCT_SQL = _filled_cte(
    {"violation_precinct": "'unknown'", "street_name": "'unknown'"}
) + """
SELECT violation_precinct,
       CAST(row_number() OVER (PARTITION BY violation_precinct ORDER BY c DESC, street_name ASC) AS INTEGER) AS rank,
       street_name, c AS tickets
FROM (SELECT violation_precinct, street_name, CAST(count(*) AS BIGINT) AS c FROM cleaned GROUP BY 1, 2)
QUALIFY rank <= 5
"""


def top_violations_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every issuing agency, its three most written violation codes."""
    counts = inputs.cleaned_counts(spark, data_dir, "issuing_agency", "violation_code")
    return top_counted_per_group(counts, "issuing_agency", "violation_code", 3, "tickets")


TOP_VIOLATIONS_PER_AGENCY_SQL = """
WITH raw AS (
  SELECT issuing_agency, violation_code FROM summons_fy2016 UNION ALL
  SELECT issuing_agency, violation_code FROM summons_fy2017
), cleaned AS (
  SELECT coalesce(issuing_agency, 'unknown') AS issuing_agency,
         CAST(coalesce(violation_code, -1) AS INTEGER) AS violation_code FROM raw
)
SELECT issuing_agency,
       CAST(row_number() OVER (PARTITION BY issuing_agency ORDER BY c DESC, violation_code ASC) AS INTEGER) AS rank,
       violation_code, c AS tickets
FROM (SELECT issuing_agency, violation_code, CAST(count(*) AS BIGINT) AS c FROM cleaned GROUP BY 1, 2)
QUALIFY rank <= 3
"""


def body_type_violation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per body type and violation code, and each pair's share of its body type."""
    merged = inputs.merged_tickets(spark, data_dir).select("vehicle_body_type", "violation_code")
    counts = count_rows_by(merged, "vehicle_body_type", "violation_code", name="tickets")
    return share_within(counts, "tickets", ["vehicle_body_type"], "share_of_body_type")


BODY_TYPE_VIOLATION_MATRIX_SQL = _MERGED_CTE.format(cols="vehicle_body_type, violation_code") + """
SELECT vehicle_body_type, violation_code, CAST(count(*) AS BIGINT) AS tickets,
       count(*) / sum(count(*)) OVER (PARTITION BY vehicle_body_type) AS share_of_body_type
FROM merged GROUP BY 1, 2
"""


def tickets_by_registration_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tickets per registration state and each state's share of all."""
    counts = inputs.cleaned_counts(spark, data_dir, "registration_state")
    return share_within(counts.drop("values"), "tickets", (), "share")


TICKETS_BY_REGISTRATION_STATE_SQL = _MERGED_CTE.format(cols="registration_state") + """
, cleaned AS (
  SELECT coalesce(CASE WHEN registration_state = '99' THEN 'unknown' ELSE registration_state END, 'unknown')
         AS registration_state FROM merged
)
SELECT registration_state, CAST(count(*) AS BIGINT) AS tickets,
       count(*) / sum(count(*)) OVER () AS share
FROM cleaned GROUP BY 1
"""


def _luxury_share(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    counts = inputs.cleaned_counts(spark, data_dir, "vehicle_make", *by, counted="violation_post_code")
    luxury = F.when(F.col("vehicle_make").isin(*tickets.LUXURY_MAKES), F.col("values"))
    posts = counts.groupBy(*by).agg(
        F.coalesce(F.sum(luxury), F.lit(0)).cast("bigint").alias("luxury_post_codes"),
        F.coalesce(F.sum("values"), F.lit(0)).cast("bigint").alias("all_post_codes"),
    )
    return posts.withColumn("luxury_share", F.try_divide("luxury_post_codes", "all_post_codes").cast("double"))


def luxury_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-null post codes held by the five luxury makes, over cleaned tickets."""
    return _luxury_share(spark, data_dir)


_LUXURY_CTE = _filled_cte(
    {"vehicle_make": "'unknown'", "violation_precinct": "'unknown'"}, ("violation_post_code",)
)

LUXURY_SHARE_SQL = _LUXURY_CTE + """
SELECT CAST(count(CASE WHEN vehicle_make IN ('Mercedes-Benz', 'BMW', 'Audi', 'Lexus', 'Porsche')
                       THEN violation_post_code END) AS BIGINT) AS luxury_post_codes,
       CAST(count(violation_post_code) AS BIGINT) AS all_post_codes,
       CASE WHEN count(violation_post_code) = 0 THEN NULL
            ELSE count(CASE WHEN vehicle_make IN ('Mercedes-Benz', 'BMW', 'Audi', 'Lexus', 'Porsche')
                            THEN violation_post_code END) / count(violation_post_code) END AS luxury_share
FROM cleaned
"""


def luxury_share_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The luxury-make share of post codes per violation precinct (text, ``'unknown'`` for missing)."""
    return _luxury_share(spark, data_dir, "violation_precinct")


LUXURY_SHARE_BY_PRECINCT_SQL = _LUXURY_CTE + """
SELECT violation_precinct,
       CAST(count(CASE WHEN vehicle_make IN ('Mercedes-Benz', 'BMW', 'Audi', 'Lexus', 'Porsche')
                       THEN violation_post_code END) AS BIGINT) AS luxury_post_codes,
       CAST(count(violation_post_code) AS BIGINT) AS all_post_codes,
       CASE WHEN count(violation_post_code) = 0 THEN NULL
            ELSE count(CASE WHEN vehicle_make IN ('Mercedes-Benz', 'BMW', 'Audi', 'Lexus', 'Porsche')
                            THEN violation_post_code END) / count(violation_post_code) END AS luxury_share
FROM cleaned GROUP BY 1
"""
