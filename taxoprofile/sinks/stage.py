"""Writers that publish stage tables as files, one folder per stage, partitioned by sample.

Text layouts are produced with Spark's own writers; where a file needs a header that
differs per file (the standardized tables name their sample in the last header field)
the header is written as the first line of each partition's single, sorted part file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import merge as merge_ops
from ..session import spread


def _path(out_dir: str, stage: str) -> str:
    return os.path.join(out_dir, stage)


def _balanced(df: DataFrame, key: str) -> DataFrame:
    """Bring rows of one ``key`` together, spread over several tasks where they are many."""
    return df.sparkSession.sql(f"SELECT /*+ REBALANCE({key}) */ * FROM {{rows}}", rows=df)


def write_lengths(lengths: DataFrame, path: str) -> None:
    """Headerless ``read_name<TAB>length`` lines, one folder per sample."""
    line = F.concat_ws("\t", "read_name", F.col("length").cast("string")).alias("value")
    _balanced(lengths.select("sample_id", line), "sample_id").write.mode("overwrite").partitionBy("sample_id").text(path)


def write_reads(lines: DataFrame, path: str) -> None:
    """Per-read output lines, one folder per sample."""
    _balanced(lines.select("sample_id", F.col("line").alias("value")), "sample_id").write.mode("overwrite").partitionBy("sample_id").text(path)


def write_report(lines: DataFrame, path: str) -> None:
    """Clade report text, one file per sample with its lines in order."""
    (lines.repartition("sample_id").sortWithinPartitions("sample_id", "line_no").select("sample_id", F.col("line").alias("value"))
          .write.mode("overwrite").partitionBy("sample_id").text(path))


def write_catalog(table: DataFrame, path: str) -> None:
    """Sequence catalog in a folder per genome, sorted by sequence id."""
    (table.repartitionByRange("genome", "seq_id").sortWithinPartitions("genome", "seq_id")
          .write.mode("overwrite").partitionBy("genome").parquet(path))


def write_csv_by(df: DataFrame, path: str, keys: list[str], order: list[str], sep: str = ",", mode: str = "overwrite") -> None:
    """CSV with a header per partition folder, one sorted file per partition."""
    (df.repartition(*keys).sortWithinPartitions(*keys, *order).write.mode(mode).partitionBy(*keys)
       .option("header", True).option("sep", sep).option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_headed_text(df: DataFrame, path: str, keys: list[str], header: F.Column, line: F.Column, order: list[str]) -> None:
    """Text files per partition whose first line is ``header``, which is the same for all rows of a partition.

    Lines are built once rows are in place, so only the columns behind them are shuffled and sorted.
    """
    rows = df.dropDuplicates(keys).withColumn("_o", F.lit(0)).unionByName(df.withColumn("_o", F.lit(1)))
    value = F.when(F.col("_o") == 0, header).otherwise(line).alias("value")
    (spread(rows, *keys).sortWithinPartitions(*keys, "_o", *order).select(*keys, value)
         .write.mode("overwrite").partitionBy(*keys).text(path))


def write_kmer_matrix(hist: DataFrame, path: str, min_k: int = 20, step: int = 1) -> None:
    """Wide k-mer CSV per sample from its length histogram: ``length,count,k_<min_k>…``.

    Each sample's header lists only its own k range, so files differ in their columns.
    Lines are built from arrays, not from thousands of columns.
    """
    from pyspark.sql import Window

    from ..operators.qc import K_RANGE_FLOOR

    hi = F.greatest(F.max("length").over(Window.partitionBy("sample_id")), F.lit(K_RANGE_FLOOR)) - 1
    ks = F.sequence(F.lit(min_k).cast("bigint"), F.col("_hi"), F.lit(step).cast("bigint"))
    header = F.concat(F.lit("length,count,"), F.array_join(F.transform(ks, lambda k: F.concat(F.lit("k_"), k.cast("string"))), ","))
    values = F.transform(ks, lambda k: (F.greatest(F.col("length") - k + 1, F.lit(0)) * F.col("count")).cast("string"))
    line = F.concat_ws(",", F.col("length").cast("string"), F.col("count").cast("string"), F.array_join(values, ","))
    write_headed_text(hist.withColumn("_hi", hi.cast("bigint")), path, ["sample_id"], header, line, ["length"])


def write_standardized(summed: DataFrame, path: str) -> None:
    """``classifier,clade,tax_id,<sample_id>`` CSV per sample and rank."""
    def q(c):
        text = F.coalesce(F.col(c).cast("string"), F.lit(""))
        return F.when(text.rlike('[",\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

    header = F.concat(F.lit("classifier,clade,tax_id,"), F.col("sample_id"))
    line = F.concat_ws(",", q("classifier"), q("clade"), q("tax_id"), F.col("abundance").cast("string"))
    write_headed_text(summed, path, ["rank", "sample_id"], header, line, ["classifier", "clade", "tax_id"])


def write_stage(df: DataFrame, out_dir: str, stage: str) -> str:
    """Publish one stage table under ``out_dir/stage`` and return that path."""
    path = _path(out_dir, stage)
    if stage == "lengths":
        write_lengths(df, path)
    elif stage == "kmer_matrix":
        write_kmer_matrix(df, path)
    elif stage == "reads":
        write_reads(df, path)
    elif stage == "report":
        write_report(df, path)
    elif stage == "catalog":
        write_catalog(df, path)
    elif stage == "fasta":
        write_fasta(df, path)
    elif stage == "curve":
        write_csv_by(df, path, ["sample_id"], ["k"])
    elif stage == "abundance":
        write_csv_by(df, path, ["sample_id", "rank"], ["taxonomy_id"], sep="\t")
    elif stage == "standardized":
        write_standardized(df, path)
    elif stage == "merged":
        wide = merge_ops.widen(df)
        write_csv_by(wide, path, ["rank"], ["classifier", "clade", "tax_id"])
    elif stage == "notes":
        df.write.mode("append").option("sep", "\t").option("header", False).csv(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def write_fasta_lines(tagged: DataFrame, raw_records: DataFrame) -> DataFrame:
    """``genome, line_no, line``: each genome's tagged FASTA text, files by path, records by number.

    Sequence lines are the stored text split at line breaks (wrapping and case kept).
    Line numbers come from per-record line counts; only those counts are ordered within a genome.
    """
    raw = raw_records.dropDuplicates(["file", "record_no"]).select("file", "record_no", F.col("sequence").alias("_raw"))
    recs = tagged.select("genome", "file", "record_no", "tagged_header").join(raw, ["file", "record_no"])
    pieces = F.filter(F.split(F.coalesce("_raw", F.lit("")), "[\r\n]"), lambda x: x != "")
    lines = recs.select("genome", "file", "record_no", F.concat(F.array("tagged_header"), pieces).alias("_lines"))
    from pyspark.sql import Window

    w = Window.partitionBy("genome").orderBy("file", "record_no").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.select("genome", "file", "record_no", F.size("_lines").alias("_size"))
    offsets = sizes.select("genome", "file", "record_no", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_before"))
    out = lines.join(offsets, ["genome", "file", "record_no"]).select("genome", "_before", F.posexplode("_lines").alias("_pos", "line"))
    return out.select("genome", (F.col("_before") + F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def write_fasta(lines: DataFrame, path: str) -> None:
    """One text file per genome folder, lines in order."""
    (lines.repartition("genome").sortWithinPartitions("genome", "line_no").select("genome", "line")
          .withColumnRenamed("line", "value").write.mode("overwrite").partitionBy("genome").text(path))


def write_fastq(reads: DataFrame, path: str, keys: list[str]) -> None:
    """Four-line records of ``header, sequence, quality``, gzipped, one file per folder of ``keys``.

    Rows arrive sorted by key, so a task has one file open at a time.
    """
    record = F.concat_ws("\n", F.concat(F.lit("@"), "header"), "sequence", F.lit("+"), "quality").alias("value")
    (reads.repartition(*keys).sortWithinPartitions(*keys, "file", "record_no").select(*keys, record)
          .write.mode("overwrite").partitionBy(*keys).option("compression", "gzip").text(path))


#: Folders that a sequence store is dealt into by the sequences' ids.
SHELVES = 256


def shelf(seq_id: F.Column) -> F.Column:
    """Folder of a sequence store that holds ``seq_id``."""
    return F.pmod(F.crc32(seq_id), F.lit(SHELVES)).cast("int")


def write_sequence_store(sequences: DataFrame, path: str) -> None:
    """Store sequences by shelf, each sorted by ``seq_id``, so that a lookup opens only the shelves it needs."""
    (sequences.withColumn("shelf", shelf(F.col("seq_id"))).repartition("shelf").sortWithinPartitions("shelf", "seq_id")
              .write.mode("overwrite").partitionBy("shelf").parquet(path))
