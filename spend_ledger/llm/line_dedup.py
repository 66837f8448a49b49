"""Deduplicate runs of lines within and across documents.

Lines are split on ``\\n`` and compared after stripping ASCII whitespace. Blank lines are ignored
and do not break a run. The first occurrence of every line is kept. Later occurrences of a multi-word
line are always removed, regardless of length or frequency.

Single-word lines can repeat by chance, so a run made up only of them is removed only if it has at least
``min_chars`` characters, or if one of its words appears as a line in at least ``BOILERPLATE_MIN_DOCS``
documents. A closing brace or an infrequent heading is therefore removed only as part of a longer run.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from spend_ledger.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    document_join_condition,
)
from spend_ledger.llm.suffix_array import find_repeated_runs
from spend_ledger.llm.tasks import take_doc_keys, map_texts
from spend_ledger.operators.keyed import skew_join
from spend_ledger.session import Scratch

MIN_CHARS = 50
BOILERPLATE_MIN_DOCS = 20

_WHITESPACE = " \t\n\v\f\r"
_RUN_TYPE = pa.struct(
    [("first_line", pa.int32()), ("last_line", pa.int32()), ("source_id", pa.int64())]
)
_EDIT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_lines_removed", pa.int64()),
        ("runs", pa.list_(_RUN_TYPE)),
    ]
)
_RUNS_SCHEMA = "array<struct<first_line: int, last_line: int, source_id: long>>"


def _hash_lines(batch: pa.RecordBatch) -> dict:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    lines_by_doc = [
        list(filter(None, map(bytes.strip, text.split(b"\n")))) for text in texts
    ]
    digests = np.frombuffer(
        b"".join(
            xxhash.xxh3_128_digest(line) for lines in lines_by_doc for line in lines
        ),
        np.int64,
    )
    line_counts = [len(lines) for lines in lines_by_doc]
    return {
        **take_doc_keys(batch, np.repeat(np.arange(len(line_counts)), line_counts)),
        "position": np.concatenate(
            [np.arange(count, dtype=np.int32) for count in line_counts]
        ),
        "symbol": digests[0::2],
        "check": digests[1::2],
        "unspaced": np.array(
            [b" " not in line for lines in lines_by_doc for line in lines], bool
        ),
    }


def _explode_hashed_lines(docs: DataFrame) -> DataFrame:
    docs_with_id = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    return map_texts(
        docs_with_id,
        _hash_lines,
        f"{DOC_KEY_SCHEMA}, position int, symbol long, check long, unspaced boolean",
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose 128-bit digest occurs more than once, using half of the digest as the line id.

    A repeated run cannot span a unique line, so most of the corpus is excluded from the suffix array.
    """
    duplicate_digests = (
        lines.groupBy("symbol", "check").count().filter(col("count") > 1)
    )
    return skew_join(lines, duplicate_digests, ["symbol", "check"], "left_semi").drop(
        "check", "unspaced"
    )


def _find_boilerplate_words(lines: DataFrame) -> DataFrame:
    """Collect the positions of each document's single-word boilerplate lines in the ``widespread`` column."""
    words = lines.filter("unspaced")
    doc_counts = (
        words.select(*DOC_KEY, "symbol", "check")
        .distinct()
        .groupBy("symbol", "check")
        .count()
    )
    boilerplate = skew_join(
        words,
        doc_counts.filter(col("count") >= BOILERPLATE_MIN_DOCS),
        ["symbol", "check"],
        "left_semi",
    )
    return boilerplate.groupBy(*DOC_KEY).agg(
        collect_set("position").alias("widespread")
    )


def _is_removable_alone(line: str, is_boilerplate: bool) -> bool:
    return len(line.split()) > 1 or (is_boilerplate and any(map(str.isalnum, line)))


def _delete_runs(
    text: str,
    duplicate_runs: list[dict],
    boilerplate_positions: set[int],
    min_chars: int,
) -> dict:
    lines = text.split("\n")
    line_lengths = [len(line.strip(_WHITESPACE)) for line in lines]
    non_blank_indices = [index for index, length in enumerate(line_lengths) if length]
    char_offsets = [0, *accumulate(line_lengths)]
    kept_lines, removed_runs, next_line = [], [], 0
    for run in duplicate_runs:
        positions = range(run["position"], run["position"] + run["length"])
        first = non_blank_indices[positions[0]]
        last = non_blank_indices[positions[-1]]
        is_long = char_offsets[last + 1] - char_offsets[first] >= min_chars
        if is_long or any(
            _is_removable_alone(
                lines[non_blank_indices[pos]], pos in boilerplate_positions
            )
            for pos in positions
        ):
            removed_runs.append(
                {"first_line": first, "last_line": last, "source_id": run["source_id"]}
            )
            kept_lines += lines[next_line:first]
            next_line = last + 1
    kept_lines += lines[next_line:]
    return {
        "text": "\n".join(kept_lines),
        "n_lines_removed": len(lines) - len(kept_lines),
        "runs": removed_runs,
    }


def _compute_edits(docs: DataFrame, scratch: Scratch, min_chars: int) -> DataFrame:
    """Return each input ``row`` as a struct with its ``edit``. Only texts with duplicate lines are sent to the UDF."""

    @arrow_udf(f"text string, n_lines_removed long, runs {_RUNS_SCHEMA}")
    def edit_udf(
        texts: pa.Array, duplicate_runs: pa.Array, boilerplate: pa.Array
    ) -> pa.Array:
        inputs = zip(
            texts.to_pylist(),
            duplicate_runs.to_pylist(),
            (set(positions or ()) for positions in boilerplate.to_pylist()),
        )
        return pa.array(
            [
                doc_runs and _delete_runs(text, doc_runs, positions, min_chars)
                for text, doc_runs, positions in inputs
            ],
            _EDIT_TYPE,
        )

    sorted_runs = sort_array(collect_list(struct("position", "length", "source_id")))
    lines = scratch.stage(_explode_hashed_lines(docs))
    runs = find_repeated_runs(_find_duplicate_lines(lines), scratch)
    runs_by_doc = scratch.stage(
        runs.groupBy(*DOC_KEY)
        .agg(sorted_runs.alias("copies"))
        .join(_find_boilerplate_words(lines), DOC_KEY, "left")
    )
    joined = docs.join(
        runs_by_doc.hint("shuffle_hash"),
        document_join_condition(docs, runs_by_doc),
        "left",
    )
    rows = joined.select(
        struct(docs["*"]).alias("row"), runs_by_doc["copies"], runs_by_doc["widespread"]
    )
    text = when(col("copies").isNotNull(), make_valid_utf8("row.text"))
    # Mark the UDF as nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    edited = edit_udf.asNondeterministic()(text, "copies", "widespread")
    return rows.select("row", edited.alias("edit"))


def deduplicate_lines(
    docs: DataFrame, scratch: Scratch, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines_removed`` and the removed ``runs`` for every row.

    Each run has its zero-based first and last line and the id of a document with an earlier occurrence.
    Occurrences are ordered by id, then text hash, then line number. Duplicate rows count as one document
    and are not deduplicated against each other. Rows with a null text or id are left unchanged.
    """
    return _compute_edits(docs, scratch, min_chars).select(
        "row.doc_id",
        coalesce("edit.text", "row.text").alias("text"),
        coalesce("edit.n_lines_removed", lit(0)).alias("n_lines_removed"),
        coalesce("edit.runs", array().cast(_RUNS_SCHEMA)).alias("runs"),
    )


def drop_duplicate_lines(
    docs: DataFrame, scratch: Scratch, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Replace ``text`` with the result of :func:`deduplicate_lines`, preserving all other columns.

    Documents left blank by deduplication are dropped. Documents that were already blank are kept.
    """
    remaining = _compute_edits(docs, scratch, min_chars).filter(
        col("edit.text").isNull() | col("edit.text").rlike(r"\S")
    )
    row = col("row").withField("text", coalesce("edit.text", "row.text"))
    return remaining.select(row.alias("row")).select("row.*")
