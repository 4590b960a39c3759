"""What LLM requests cost, at the price that was valid when each was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions import utc_date
from parlance.operators.asof import with_latest


def llm_cost_report(usage: DataFrame, models: DataFrame, prices: DataFrame) -> DataFrame:
    """Per UTC day and model (NULL included): requests, tokens, cost in US dollars and requests without a price.

    A request without a model, price or token count has no cost but is still counted.
    """
    requests = usage.select("id", "create_date").join(models.withColumnRenamed("request_id", "id"), "id", "left")
    priced = with_latest(requests, prices, "model_name", "create_date", "valid_from", "price_id")
    cost = (
        F.col("prompt_tokens") * F.col("latest.prompt_usd_per_million")
        + F.col("completion_tokens") * F.col("latest.completion_usd_per_million")
    ) / 1_000_000
    rows = priced.select(
        utc_date("create_date").alias("record_date"), "model_name", "prompt_tokens", "completion_tokens", cost.alias("cost")
    )
    return rows.groupBy("record_date", "model_name").agg(
        F.count("*").alias("requests"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        F.sum("cost").alias("cost_usd"),
        F.count_if(F.col("cost").isNull()).alias("unpriced_requests"),
    )


# Reference SQL (DuckDB).
LLM_COST_REPORT_SQL = """
WITH r AS (
    SELECT u.id, u.create_date, m.model_name, m.prompt_tokens, m.completion_tokens
    FROM genai_requests_usage u LEFT JOIN genai_request_model m ON m.request_id = u.id
), p AS (
    SELECT r.*, (r.prompt_tokens * x.prompt_usd_per_million + r.completion_tokens * x.completion_usd_per_million) / 1000000 AS cost
    FROM r LEFT JOIN LATERAL (
        SELECT * FROM genai_model_price g WHERE g.model_name = r.model_name AND g.valid_from <= r.create_date
        ORDER BY valid_from DESC, price_id DESC LIMIT 1) x ON true
)
SELECT CAST(create_date AT TIME ZONE 'UTC' AS DATE) AS record_date, model_name, count(*) AS requests,
       CAST(sum(prompt_tokens) AS BIGINT) AS prompt_tokens, CAST(sum(completion_tokens) AS BIGINT) AS completion_tokens,
       sum(cost) AS cost_usd, count(*) FILTER (WHERE cost IS NULL) AS unpriced_requests
FROM p GROUP BY ALL
"""
