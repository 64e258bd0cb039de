"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es".split(),
    "fi": "kk aa ss ää lu mi jo vu pp ki yö".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = (
    "row key score kept words lines parts spans tokens root shard size seed ids stratum good "
    "position original chosen languages item_id start matches host rule verdict linked"
).split()

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def words(num_words, seed, lang="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed, lang="en"):
    return " ".join(words(num_words, seed, lang))


def apply_random_edits(original_words, num_edits, seed):
    """Return a copy of the words with ``num_edits`` random inserts, substitutions or deletes."""
    rng = random.Random(seed)
    result = list(original_words)
    for edit in range(num_edits):
        pos = rng.randrange(len(result))
        edit_type = rng.randrange(3)
        result[pos : pos + (edit_type > 0)] = [f"new{seed}x{edit}"] * (edit_type < 2)
    return result


def edge_case_rows():
    """Return ``(doc_id, text)`` pairs covering edge cases."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, "one"),
        (905, "\x00 nul \x1f unit \x85 next \u00a0 hard \u2028 line ▁ İ ẞ ǅ 😀 中文"),
        (906, generate_text(30_000, 906)),
        (907, "x" * 20_000),
        (908, "again " * 3_000),
        (909, generate_text(40, 909)),
        (909, generate_text(40, 909)),
        (None, generate_text(40, 910)),
        (None, None),
        (-(2**63), "1234 5678 ..."),
        (2**63 - 1, generate_text(40, 909)),
    ]


def table(rows):
    """Build an Arrow documents table from ``(doc_id, text[, lang])`` tuples."""

    def build_record(doc_id, text, lang="en"):
        metadata = () if text is None else ("web", len(text))
        return dict(zip(DOCUMENTS_SCHEMA.names, (doc_id, text, lang, *metadata)))

    return pa.Table.from_pylist([build_record(*row) for row in rows], DOCUMENTS_SCHEMA)


def with_conflicting_columns(arrow_table):
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.repeat("theirs", len(arrow_table))
        )
    return arrow_table


def documents(spark, rows):
    """Create a documents DataFrame with extra columns that collide with operator column names."""
    return spark.createDataFrame(with_conflicting_columns(table(rows))).coalesce(3)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def read_table_rows(data_dir, name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_python_operators(df):
    """Return the names of the Python operators in the DataFrame's physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [name for name in ("EvalPython", "InPandas", "InArrow") if name in plan]
