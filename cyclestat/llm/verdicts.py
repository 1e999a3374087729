"""Carrying decisions about documents out on their table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.plans.common import materialize


def keep_by_id(documents: DataFrame, verdicts: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` that ``verdicts`` (``doc_id``, ``kept``) does not drop.

    Only the ids to drop are matched; where they are few, the texts are not
    shuffled.  An id that several rows share goes only if all of them are
    dropped; a row whose id is NULL stays, as no verdict can be matched to it.
    """
    dropped = verdicts.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept AND doc_id IS NOT NULL")
    dropped = materialize(documents.sparkSession, dropped.select(F.col("doc_id").alias(id_column)), "verdicts")
    return documents.join(dropped, id_column, "left_anti").select(documents.columns)
