"""Jobs over the tag links: filters, joins and per-record tag profiles.

Every job takes a Spark session and the folder of the table snapshots and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the snapshot tables and serve as cross-checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.constants import CASE, CONTACT, ENTITY
from batchwright.functions.expressions import outreach_tag_string as tag_string_expr
from batchwright.operators import spelling
from batchwright.operators import tags as ops
from batchwright.operators.profile_history import profile_history
from batchwright.operators.selection import market_filter as keep_market
from batchwright.session import run_dir
from batchwright.sources.tables import CrmTables


def live_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag links that are not soft-deleted, of any record type."""
    t = CrmTables(spark, tables_dir)
    return ops.live_rows(t.model_tags).select("id", "model_type", "model_id", "tag_id",
                                              "created_at", "updated_at")


LIVE_LINKS_SQL = """
SELECT id, model_type, model_id, tag_id, created_at, updated_at
FROM model_tags WHERE deleted_at IS NULL
"""


def model_type_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag links that point at entities, deleted or not."""
    t = CrmTables(spark, tables_dir)
    return ops.model_type_filter(t.model_tags, ENTITY).select("id", "model_id", "tag_id",
                                                               "deleted_at")


ENTITY_LINKS_SQL = """
SELECT id, model_id, tag_id, deleted_at FROM model_tags WHERE model_type = 'Entity'
"""


def tag_link_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live tag links joined to their live tags."""
    t = CrmTables(spark, tables_dir)
    return ops.tag_link_join(t.model_tags, t.tags)


LIVE_TAGGED_LINKS_SQL = """
SELECT l.id, l.model_type, l.model_id, l.tag_id, t.name, t.tag_category_id
FROM model_tags l JOIN tags t ON l.tag_id = t.id AND t.deleted_at IS NULL
WHERE l.deleted_at IS NULL
"""


def _profile(spark: SparkSession, tables_dir: str, model_type: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    return ops.tag_profile(t.model_tags, t.tags, model_type)


def tag_profile_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, region, batch, flags and decisions of every tagged entity."""
    return _profile(spark, tables_dir, ENTITY)


def tag_profile_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profile for cases, from links of type Case."""
    return _profile(spark, tables_dir, CASE)


def tag_profile_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profile for contacts, from links of type Contact."""
    return _profile(spark, tables_dir, CONTACT)


def entity_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's country, region and batch over time, to trace where it stood when
    an earlier batch went out."""
    t = CrmTables(spark, tables_dir)
    return profile_history(t.model_tags, t.tags, ENTITY).withColumnRenamed("model_id", "entity_id")


ENTITY_PROFILE_HISTORY_SQL = """
WITH spans AS (
  SELECT DISTINCT l.model_id, t.tag_category_id AS category, t.name,
    coalesce(greatest(l.created_at, t.created_at), TIMESTAMP '0001-01-01') AS since,
    coalesce(least(l.deleted_at, t.deleted_at), TIMESTAMP '9999-01-01') AS until
  FROM model_tags l JOIN tags t ON l.tag_id = t.id
  WHERE l.model_type = 'Entity' AND t.tag_category_id IN (1, 2, 3)),
points AS (
  SELECT model_id, since AS moment FROM spans WHERE since < until
  UNION SELECT model_id, until FROM spans WHERE since < until),
states AS (
  SELECT p.model_id, p.moment, max(s.name) FILTER (WHERE category = 1) AS country,
    max(s.name) FILTER (WHERE category = 3) AS region, max(s.name) FILTER (WHERE category = 2) AS batch
  FROM points p LEFT JOIN spans s ON s.model_id = p.model_id AND s.since <= p.moment AND s.until > p.moment
  GROUP BY p.model_id, p.moment),
changed AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY model_id ORDER BY moment)
  QUALIFY row_number() OVER w = 1 OR lag(country) OVER w IS DISTINCT FROM country
    OR lag(region) OVER w IS DISTINCT FROM region OR lag(batch) OVER w IS DISTINCT FROM batch),
periods AS (
  SELECT *, lead(moment) OVER (PARTITION BY model_id ORDER BY moment) AS next FROM changed)
SELECT model_id AS entity_id, nullif(moment, TIMESTAMP '0001-01-01') AS valid_from,
  nullif(next, TIMESTAMP '9999-01-01') AS valid_to, country, region, batch
FROM periods WHERE coalesce(country, region, batch) IS NOT NULL
"""


def tag_category_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest country, region and batch tag name per tagged entity."""
    t = CrmTables(spark, tables_dir)
    return ops.tag_category_pivot(t.model_tags, t.tags, ENTITY)


def tag_name_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EDU/GOV reason and investigation hold flag per tagged case."""
    t = CrmTables(spark, tables_dir)
    return ops.tag_name_flags(t.model_tags, t.tags, CASE)


def tag_ordered_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision tags of each tagged case, comma-joined in tag id order."""
    t = CrmTables(spark, tables_dir)
    return ops.tag_ordered_concat(t.model_tags, t.tags, CASE)


def batch_tag_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live tags whose name starts with 'Batch'."""
    return ops.batch_tag_filter(CrmTables(spark, tables_dir).tags)


BATCH_PREFIX_TAGS_SQL = """
SELECT id, name, tag_category_id FROM tags
WHERE deleted_at IS NULL AND starts_with(name, 'Batch')
"""


def batch_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number parsed from every live batch-category tag name."""
    return ops.batch_numbers(CrmTables(spark, tables_dir).tags)


BATCH_TAG_NUMBERS_SQL = """
SELECT id, name,
  TRY_CAST(NULLIF(regexp_extract(name, '([0-9]+)$', 1), '') AS INTEGER) AS batch_no
FROM tags WHERE deleted_at IS NULL AND tag_category_id = 2
"""


def outreach_tag_string(spark: SparkSession, tables_dir: str, batch_no: int = 7) -> DataFrame:
    """The outreach tag string of every entity profile for one batch number."""
    t = CrmTables(spark, tables_dir)
    profiles = ops.tag_profile(t.model_tags, t.tags, ENTITY, ("country", "region"))
    return profiles.select("model_id", tag_string_expr("country", "region", batch_no)
                           .alias("outreach_tags"))


def market_filter(spark: SparkSession, tables_dir: str, market: str = "Peru") -> DataFrame:
    """Entity profiles whose aggregated country is exactly the market."""
    t = CrmTables(spark, tables_dir)
    profiles = ops.tag_profile(t.model_tags, t.tags, ENTITY, ("country", "region", "batch"))
    return keep_market(profiles, market)


def multi_country_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records carrying more than one distinct country tag name, with the name
    the exports pick (the greatest)."""
    t = CrmTables(spark, tables_dir)
    links = ops.tag_link_join(t.model_tags, t.tags).where(
        F.col("model_type").isin(ENTITY, CASE, CONTACT) & (F.col("tag_category_id") == 1))
    names = (links.select("model_type", "model_id", "name").distinct()
             .groupBy("model_type", "model_id")
             .agg(F.array_sort(F.collect_list("name")).alias("names"))
             .where(F.size("names") >= 2))
    return names.select("model_type", "model_id", F.size("names").cast("int").alias("n_countries"),
                        F.array_join("names", ",").alias("countries"),
                        F.element_at("names", -1).alias("chosen"))


MULTI_COUNTRY_RECORDS_SQL = """
WITH c AS (
  SELECT DISTINCT l.model_type, l.model_id, t.name
  FROM model_tags l JOIN tags t ON l.tag_id = t.id AND t.deleted_at IS NULL
  WHERE l.deleted_at IS NULL AND l.model_type IN ('Entity', 'Case', 'Contact')
    AND t.tag_category_id = 1)
SELECT model_type, model_id, CAST(count(*) AS INTEGER) AS n_countries,
  string_agg(name, ',' ORDER BY name) AS countries, max(name) AS chosen
FROM c GROUP BY model_type, model_id HAVING count(*) >= 2
"""


def merge_tag_spellings(t: CrmTables, out_dir: str) -> DataFrame:
    """Merge the spellings of every tag, write the new ``tags`` and ``model_tags`` tables
    into ``out_dir`` and return the changed links."""
    saved = {}
    for name, make in (("replaced", lambda: spelling.replaced_tags(t.tags, t.model_tags)),
                       ("changes", lambda: spelling.link_changes(t.model_tags, saved["replaced"]))):
        make().write.parquet(f"{out_dir}/{name}")
        saved[name] = t.spark.read.parquet(f"{out_dir}/{name}")
    tags, links = spelling.merged_tables(t.tags, t.model_tags, saved["replaced"], saved["changes"])
    tags.write.parquet(f"{out_dir}/tags.parquet")
    links.write.parquet(f"{out_dir}/model_tags.parquet")
    return saved["changes"]


def tag_spelling_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links re-pointed or dropped by merging tag spellings; the merged tables are written
    to a new folder below the shared folder."""
    return merge_tag_spellings(CrmTables(spark, tables_dir), run_dir(spark, "tag-spellings"))
