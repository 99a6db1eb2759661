"""Sinks: text folders per tag and console previews of micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_by_tag(df: DataFrame, base: str, tag_col: str = "tag", text_col: str = "value") -> None:
    """Write ``text_col`` as UTF-8 text, one folder per tag under ``base``.

    Every row becomes one line ended by LF.  Only the folders of tags present
    in ``df`` are replaced; other tags' folders are left untouched (dynamic
    partition overwrite).
    """
    (
        df.select(text_col, tag_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .partitionBy(tag_col)
        .text(base)
    )


def preview(batch: DataFrame, batch_id: int, num_rows: int = 10) -> list:
    """Print the first ``num_rows`` rows of a micro-batch; returns those rows.

    Only ``num_rows`` rows ever reach the driver.
    """
    rows = batch.limit(num_rows).collect()
    header = f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------"
    print(header)
    cols = batch.columns
    print(" | ".join(cols))
    for r in rows:
        print(" | ".join("null" if r[c] is None else str(r[c]) for c in cols))
    return rows
