"""Column functions that name samples after their FASTQ files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _drop_suffix(text: Column) -> Column:
    return F.regexp_replace(text, r"\.fq\.gz\z", "")


def sample_id_from_name(path: Column) -> Column:
    """Base name with everything through its last underscore dropped, then '.fq.gz' dropped."""
    return _drop_suffix(F.regexp_replace(base_name(path), r"^.*_", ""))


def sample_id_from_path(path: Column, root: str) -> Column:
    """Path below ``root`` with '/' turned into '__' and '.fq.gz' dropped; null outside the root."""
    prefix = root.rstrip("/") + "/"
    relative = F.substring(path, len(prefix) + 1, 1 << 30)
    named = _drop_suffix(F.replace(relative, F.lit("/"), F.lit("__")))
    return F.when(F.startswith(path, F.lit(prefix)), named)


class SampleIdCollision(ValueError):
    """Two different files were given the same sample id."""


def check_unique_sample_ids(files: DataFrame) -> None:
    """Raise when two distinct files of ``files(file, sample_id)`` share a sample id.

    ``files`` holds one row per distinct file, so the check reads only file names.
    """
    clashes = (
        files.groupBy("sample_id")
        .agg(F.count_distinct("file").alias("n"), F.array_sort(F.collect_set("file")).alias("files"))
        .filter(F.col("n") > 1)
        .limit(5)
        .collect()
    )
    if clashes:
        detail = "; ".join(f"{r['sample_id']!r} from {list(r['files'])}" for r in clashes)
        raise SampleIdCollision(f"files share a sample id: {detail}")
