"""Inventory jobs over ``stored_objects``: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from statlake.operators import storage
from statlake.operators.ledger import current_ledger
from statlake.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def retention_tier(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return storage.retention_tier(read_table(spark, root, "stored_objects"), as_of)


def retention_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return storage.retention_summary(retention_tier(spark, root, as_of))


def storage_footprint(spark: SparkSession, root: str) -> DataFrame:
    return storage.storage_footprint(read_table(spark, root, "stored_objects"))


def cold_storage_savings(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What moving objects that nobody reads to infrequent-access storage would save."""
    inventory, reads, lines = (read_table(spark, root, t) for t in ("stored_objects", "object_reads", "cost_lines"))
    return storage.cold_storage_savings(inventory, reads, current_ledger(lines), as_of)


def retention_rule_impact(spark: SparkSession, root: str) -> DataFrame:
    """Who still reads raw landed files at an age when the retention rule would slow or delete them."""
    return storage.retention_rule_impact(read_table(spark, root, "stored_objects"), read_table(spark, root, "object_reads"))


def unread_landing_files(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Raw landed files that ingestion never read, before the retention rule deletes them."""
    return storage.unread_landing_files(read_table(spark, root, "stored_objects"), read_table(spark, root, "object_reads"), as_of)


# Expected-result SQL (DuckDB dialect) stating what the inventory queries return, for tests.

RETENTION_TIER_SQL = """
WITH o AS (SELECT DISTINCT ON (path) * FROM stored_objects WHERE bucket = 'raw-landing-7f3a')
SELECT path, size_bytes, created, CAST(DATE '2025-12-31' - created AS INTEGER) AS age_days,
       CASE WHEN DATE '2025-12-31' - created < 30 THEN 'standard'
            WHEN DATE '2025-12-31' - created < 90 THEN 'infrequent' ELSE 'expired' END AS tier
FROM o
"""

RETENTION_SUMMARY_SQL = f"""
WITH t AS ({RETENTION_TIER_SQL})
SELECT tier, COUNT(*)::BIGINT AS objects, SUM(size_bytes)::BIGINT AS bytes FROM t GROUP BY tier
"""

STORAGE_FOOTPRINT_SQL = """
WITH o AS (SELECT DISTINCT ON (path) * FROM stored_objects)
SELECT bucket, split_part(path, '/', 1) AS prefix, storage_class, COUNT(*)::BIGINT AS objects,
       SUM(size_bytes)::BIGINT AS bytes, MIN(created) AS oldest, MAX(created) AS newest
FROM o GROUP BY 1, 2, 3
"""

COLD_STORAGE_SAVINGS_SQL = """
WITH o AS (SELECT DISTINCT ON (path) * FROM stored_objects WHERE storage_class = 'STANDARD'),
r AS (SELECT path, MAX(CAST(read_at AT TIME ZONE 'UTC' AS DATE)) AS day FROM object_reads
      WHERE CAST(read_at AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-12-31' GROUP BY path),
a AS (SELECT bucket, size_bytes, DATE '2025-12-31' - GREATEST(created, COALESCE(day, created)) >= 30 AS cold
      FROM o LEFT JOIN r USING (path)),
cur AS (SELECT * FROM cost_lines QUALIFY ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY exported_at DESC) = 1),
m AS (SELECT COALESCE(SUM(amount) FILTER (WHERE service = 'object-storage' AND usage_type LIKE 'stored-bytes:standard%'), 0)::DOUBLE
             / COUNT(DISTINCT date_trunc('month', date)) AS monthly FROM cur),
b AS (
SELECT bucket, COUNT(*)::BIGINT AS objects, SUM(size_bytes)::BIGINT AS bytes,
       COUNT(*) FILTER (WHERE cold)::BIGINT AS cold_objects, COALESCE(SUM(size_bytes) FILTER (WHERE cold), 0)::BIGINT AS cold_bytes,
       (SELECT monthly FROM m) * 0.4 * cold_bytes / (SELECT SUM(size_bytes) FROM a) AS monthly_savings
FROM a GROUP BY bucket)
SELECT *, 12 * monthly_savings AS annual_savings FROM b
"""

_LANDED_FILES = "SELECT DISTINCT ON (path) * FROM stored_objects WHERE bucket = 'raw-landing-7f3a' AND NOT ends_with(path, '/')"

RETENTION_RULE_IMPACT_SQL = f"""
WITH o AS ({_LANDED_FILES}), r AS (SELECT DISTINCT path, read_at, reader FROM object_reads),
a AS (SELECT reader, path, CAST(read_at AT TIME ZONE 'UTC' AS DATE) - created AS age FROM r JOIN o USING (path))
SELECT reader, COUNT(*) AS reads, COUNT(*) FILTER (WHERE age BETWEEN 30 AND 89) AS cool_reads,
       COUNT(*) FILTER (WHERE age >= 90) AS lost_reads, COUNT(DISTINCT path) FILTER (WHERE age >= 90) AS lost_files
FROM a WHERE age >= 0 GROUP BY reader
"""

UNREAD_LANDING_FILES_SQL = f"""
WITH o AS ({_LANDED_FILES})
SELECT path, size_bytes, created, created + 90 AS delete_on, created + 90 - DATE '2025-12-31' AS days_left
FROM o WHERE created <= DATE '2025-12-31' AND NOT EXISTS (
  SELECT 1 FROM object_reads r WHERE r.path = o.path AND r.reader = 'etl-ingest'
  AND CAST(r.read_at AT TIME ZONE 'UTC' AS DATE) BETWEEN o.created AND DATE '2025-12-31')
"""
