"""Agents' answer rates adjusted for the campaigns and hours that they worked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.operators.activity import with_agent
from switchboard.operators.base import kept_flagged

FACTORS = ("agent", "campaign", "hour")


def fair_agent_comparison(tickets: DataFrame) -> DataFrame:
    """Each agent's answer rate, and the rate expected had the agent taken everybody's calls.

    A logistic model gives every agent, campaign and hour of day an effect of its own,
    and draws each effect towards none as half its square adds to the loss. Calls are
    counted per agent, campaign and hour first, so fitting reads a small table.
    The model's effects, one per agent, campaign and hour, are all that the driver holds.
    If all calls ended alike, the adjusted rate is the answer rate.
    """
    calls = with_agent(kept_flagged(tickets)).where("start_time IS NOT NULL")
    names = [F.col("agent_id").alias("agent"), F.col("campaign_id").cast("string").alias("campaign")]
    cells = calls.groupBy(*names, F.hour("start_time").cast("string").alias("hour"), "answered").agg(
        F.count("*").cast("double").alias("calls")
    )
    cells = cells.persist()
    try:
        rates = cells.groupBy("agent").agg(
            F.sum("calls").cast("long").alias("calls"), (F.sum(F.col("calls") * F.col("answered")) / F.sum("calls")).alias("answer_rate")
        )
        total, answered = cells.agg(F.sum("calls"), F.sum(F.col("calls") * F.col("answered"))).first()
        if not total or answered in (0, total):
            alike = rates.withColumn("adjusted_rate", F.col("answer_rate"))
            return alike.select(F.col("agent").alias("agent_id"), "calls", "answer_rate", "adjusted_rate")

        columns = [f"{name}_index" for name in FACTORS]
        indexer = StringIndexer(inputCols=list(FACTORS), outputCols=columns).fit(cells)
        indexed = indexer.transform(cells)
        encoder = OneHotEncoder(inputCols=columns, outputCols=[f"{name}_set" for name in FACTORS], dropLast=False)
        encoded = encoder.fit(indexed).transform(indexed)
        rows = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features").transform(encoded)
        # Spark divides the loss, but not the penalty, by the number of calls.
        model = LogisticRegression(
            labelCol="answered", weightCol="calls", regParam=1 / total, standardization=False, maxIter=1000, tol=1e-14
        ).fit(rows)
        values = model.coefficients.toArray()
        effects = dict(zip(FACTORS, np.split(values, np.cumsum([len(labels) for labels in indexer.labelsArray])[:-1])))

        # Not more rows than campaigns times hours of the day.
        work = indexed.groupBy("campaign_index", "hour_index").agg(F.sum("calls").alias("calls")).toPandas()
        base = model.intercept + effects["campaign"][work["campaign_index"].astype(int)] + effects["hour"][work["hour_index"].astype(int)]
        share = work["calls"].to_numpy() / total

        def adjust(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(adjusted_rate=[float(share @ (1 / (1 + np.exp(-base - e)))) for e in batch["effect"]]).drop(columns="effect")

        agents = tickets.sparkSession.createDataFrame(
            pd.DataFrame({"agent": list(indexer.labelsArray[0]), "effect": effects["agent"]}), "agent string, effect double"
        )
        adjusted = agents.mapInPandas(adjust, "agent string, adjusted_rate double")
        found = rates.join(adjusted, "agent").select(F.col("agent").alias("agent_id"), "calls", "answer_rate", "adjusted_rate")
        return found.checkpoint()
    finally:
        cells.unpersist()
