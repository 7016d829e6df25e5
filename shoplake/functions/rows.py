"""Row selection that keeps expensive expressions computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true, without the column.

    A plain filter on a computed column is pushed below the projection that
    computes it, with the expression copied into the filter, so a costly
    parse or decode would run twice per row.  Emitting each row as a zero- or
    one-element array through ``inline`` keeps one evaluation: a generator is
    not something a predicate can be pushed through.
    """
    cols = [c for c in df.columns if c != flag]
    kept = F.when(F.coalesce(F.col(flag), F.lit(False)), F.array(F.struct(*cols)))
    return df.select(F.inline(kept))
