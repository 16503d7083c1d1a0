"""Feature preparation for models over report columns that may be NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_aware_features(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Assemble ``columns`` into a vector, each as (value or 0, 1 when NULL).

    A missing altitude is itself a strong signal (ground reports usually
    carry none), so NULL is kept as information instead of being dropped or
    imputed away.
    """
    parts = []
    for c in columns:
        df = df.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        df = df.withColumn(f"_n_{c}", F.col(c).isNull().cast("double"))
        parts += [f"_f_{c}", f"_n_{c}"]
    assembled = VectorAssembler(inputCols=parts, outputCol=out).transform(df)
    return assembled.drop(*parts)


def held_out(df: DataFrame, modulus: int = 10) -> F.Column:
    """Test-set rule: reports whose archive batch number is divisible by ``modulus``."""
    return (F.col("msg_seq") % F.lit(modulus)) == 0
