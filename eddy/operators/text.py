"""Lines, tokens and token counts from landed files and topic messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import body_lines, decode_utf8, is_valid_utf8, tokens
from eddy.operators.prefix import prefix_aggregate
from eddy.session import materialize, spread


def file_lines(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per line of every file: ``file_id, line_no`` (from 1), ``line`` and ``keep`` columns."""
    return files.select("file_id", *keep, F.posexplode(body_lines(F.col("body"))).alias("pos", "line")) \
        .select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line", *keep)


def invalid_files(files: DataFrame) -> DataFrame:
    """``file_id, path`` of files whose body is not well-formed UTF-8."""
    return files.where(~is_valid_utf8(F.col("body"))).select("file_id", "path")


def line_tokens(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token with its 0-based position ``pos`` and the ``keep`` columns."""
    return lines.select(*keep, F.posexplode(tokens(F.col(line_col))).alias("pos", "token")) \
        .withColumn("pos", F.col("pos").cast("int"))


def token_counts(tokens_df: DataFrame, token_col: str = "token") -> DataFrame:
    """``word, cnt`` over all tokens; combined map-side, so hot tokens shrink before the shuffle."""
    return tokens_df.groupBy(F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def running_token_counts(tokens_df: DataFrame, order_by: Sequence[str],
                         token_col: str = "token", block_bits: int = 20, within: Sequence[str] = (),
                         n: Column | None = None) -> DataFrame:
    """After every token, that token's count so far in ``order_by`` order (this one included).

    A hierarchical prefix sum per token (see :mod:`eddy.operators.prefix`), so
    the most frequent token is spread over many tasks. With columns ``within``, whose groups must
    be small, tokens are counted in each group alone. A row stands for ``n`` tokens (default 1).
    """
    df = tokens_df.withColumn("word", F.col(token_col))
    out = prefix_aggregate(df, F.lit(1).cast("bigint") if n is None else n, "sum", order_by,
                           partition_by=["word", *within], out="cnt", inclusive=True, block_bits=block_bits,
                           levels=0 if within else 2)
    return out


def with_lines_before(files: DataFrame) -> DataFrame:
    """Add ``lines_before``: a number of lines that the files with smaller ids have at most.

    So ``lines_before + line_no`` rises through all lines of all files, with a gap of at most one
    line for each file, and blocks of it hold equally much whether files are many or large.
    """
    text = F.col("body").cast("string")
    most = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    sizes = materialize(files.groupBy("file_id").agg(F.coalesce(F.max(most), F.lit(0)).cast("bigint").alias("lines")))
    before = prefix_aggregate(sizes, "lines", "sum", ["file_id"], out="lines_before")
    return files.join(before.select("file_id", F.coalesce("lines_before", F.lit(0)).alias("lines_before")), "file_id")


def running_file_counts(files: DataFrame, block_bits: int = 14) -> DataFrame:
    """After every token of landed files, that token's count so far: by file, then line, then position.

    Lines are dealt to tasks in blocks of ``2**block_bits`` consecutive ones, which may be those of many
    files or a part of one, and their tokens are counted there. So tokens are not shuffled, and a word that
    every line holds is spread like any other. Its count in earlier blocks goes ahead of the block's tokens.
    """
    place = F.col("lines_before") + F.col("line_no")
    lines = file_lines(with_lines_before(files), keep=["lines_before"]) \
        .select("file_id", "line_no", "line", F.shiftright(place, block_bits).alias("block"))
    in_blocks = line_tokens(lines, keep=["block"]).groupBy("block", "token").agg(F.count(F.lit(1)).alias("n"))
    earlier = prefix_aggregate(in_blocks, "n", "sum", ["block"], partition_by=["token"], out="earlier", levels=0) \
        .where("earlier > 0").select("block", "token", F.col("earlier").alias("n"))
    found = line_tokens(spread(lines, "block", times=2), keep=["file_id", "line_no", "block"]) \
        .withColumn("n", F.lit(1).cast("bigint"))
    both = found.unionByName(spread(earlier, "block", times=2), allowMissingColumns=True)
    # Rows without a file, the counts of earlier blocks, are first in ascending order.
    return running_token_counts(both, ["file_id", "line_no", "pos"], within=["block"], n=F.col("n")) \
        .where(F.col("file_id").isNotNull()).select("file_id", "line_no", "pos", "word", "cnt")


def topic_lines(messages: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, line`` for every message with a value; keys are ignored."""
    return (messages.where(F.col("value").isNotNull())
            .select("partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("line")))


def redelivered(files: DataFrame) -> DataFrame:
    """Files that repeat the path and bytes of an earlier file, with the first copy's id.

    Bodies are matched by path, length and SHA-256 digest, so only small keys
    are shuffled, never the bodies themselves.
    """
    keyed = files.select("file_id", "path", F.octet_length("body").alias("n"),
                         F.sha2(F.col("body"), 256).alias("digest"))
    firsts = prefix_aggregate(keyed, "file_id", "min", ["file_id"], partition_by=["path", "n", "digest"],
                              out="first_file_id", levels=1)
    return (firsts.where(F.col("file_id") > F.col("first_file_id"))
            .select("file_id", "path", "first_file_id"))
