"""The star under names for SQL users, with three analysis views on top of it.

Spark keeps the text of these views and resolves it whenever one is queried. A view
therefore agrees with the tables beside it at any time, also after their files changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.schemas import CAPACITIES, DIMENSIONS, FACT_COLUMNS
from claimscope.sources.calendar import calendar_dimension

MONTHLY = """
WITH months AS (
  SELECT year(loss_date) AS loss_year, month(loss_date) AS loss_month, count(*) AS claims,
         CAST(sum(total_incurred) AS DECIMAL(28,2)) AS total_incurred,
         avg(CAST(claim_amount AS DOUBLE)) AS average_severity,
         avg(CAST(settlement_days AS DOUBLE)) AS average_settlement_days,
         avg(CAST(sla_met_flag AS DOUBLE)) AS sla_compliance
  FROM fact_claims GROUP BY 1, 2)
SELECT *, lag(claims, 12) OVER w AS claims_prior_year, lag(total_incurred, 12) OVER w AS incurred_prior_year,
       sum(claims) OVER (ORDER BY loss_year, loss_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12m_claims,
       CAST(sum(total_incurred) OVER (ORDER BY loss_year, loss_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
            AS DECIMAL(28,2)) AS rolling_12m_incurred
FROM months WINDOW w AS (ORDER BY loss_year, loss_month)"""

SCORECARD = """
SELECT handler_key, handler, team, count(*) AS claims_handled, count_if(open_status_flag = 1) AS open_workload,
       avg(CAST(claim_amount AS DOUBLE)) AS average_claim_value, avg(CAST(settlement_days AS DOUBLE)) AS settlement_days,
       avg(CAST(sla_met_flag AS DOUBLE)) AS sla_compliance, avg(CAST(reopened_flag AS DOUBLE)) AS reopen_rate,
       avg(CAST(complaint_flag AS DOUBLE)) AS complaint_rate
FROM fact_claims JOIN dim_handler USING (handler_key) JOIN dim_status USING (status_key)
GROUP BY handler_key, handler, team"""

#: A claim's place is the number of claims in better groups of score and amount, which is a
#: short table, plus its place in its own group. So no task sorts all claims.
PRIORITY = f"""
WITH claims AS (
  SELECT claim_id, fraud_risk_score, claim_amount, synthetic_fraud_target_flag, floor(claim_amount / 1000) AS band FROM fact_claims),
sizes AS (SELECT fraud_risk_score AS score, band AS amounts, count(*) AS n FROM claims GROUP BY 1, 2),
places AS (
  SELECT score, amounts, sum(n) OVER (ORDER BY score DESC NULLS LAST, amounts DESC NULLS LAST) - n AS ahead, sum(n) OVER () AS total
  FROM sizes),
queue AS (
  SELECT claims.*, total, ahead + row_number() OVER (
           PARTITION BY fraud_risk_score, band ORDER BY claim_amount DESC NULLS LAST, claim_id NULLS LAST) AS queue_position
  FROM claims JOIN places ON fraud_risk_score <=> score AND band <=> amounts)
SELECT capacity_pct, claim_id, fraud_risk_score, queue_position, synthetic_fraud_target_flag,
       CAST(queue_position <= (total * capacity_pct + 99) DIV 100 AS INT) AS selected_for_review
FROM queue LATERAL VIEW explode(array({', '.join(map(str, CAPACITIES))})) AS capacity_pct"""

ANALYSES = {"vw_monthly_claims_performance": MONTHLY, "vw_handler_balanced_scorecard": SCORECARD,
            "vw_investigation_priority": PRIORITY}
TABLES = (*DIMENSIONS, "dim_date", "fact_claims")


def register_star(spark: SparkSession, root: str) -> None:
    """Make the tables under ``root`` and the analysis views available to ``spark.sql``.

    Repeated rows of a claim count once in ``fact_claims``.
    """
    def define(name: str, query: str) -> None:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")

    def files(name: str) -> str:
        return f"parquet.`{root.rstrip('/')}/{name}.parquet`"

    for name in DIMENSIONS:
        define(name, f"SELECT * FROM {files(name)}")
    calendar_dimension(spark).createOrReplaceTempView("dim_date")
    others = ", ".join(f"first({c}) AS {c}" for c in FACT_COLUMNS if c != "claim_id")
    define("fact_claims", f"SELECT {', '.join(FACT_COLUMNS)} FROM (SELECT claim_id, {others} FROM {files('fact_claims')} GROUP BY claim_id)")
    for name, query in ANALYSES.items():
        define(name, query)


def sql_analysis_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the star and its views for SQL and list each with its number of rows."""
    register_star(spark, root)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS relation, '{kind}' AS kind, count(*) AS row_count FROM {name}"
        for kind, names in (("table", TABLES), ("view", ANALYSES)) for name in names))
