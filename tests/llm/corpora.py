"""Small test corpora. All text is synthetic, including the deliberately corrupt samples."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = (
    "part row row_key others document kept score rank digest length ids piece start key copy content payload "
    "salt pivot tile label n_bytes _0 _1 id cell distance run count head core form root phrase prefix total"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "One two",
    "ÄÖÜ straße İstanbul",
    "nul\0inside and\xa0no-break em　wide \x1c\x85 spaces",
    "emoji 👩‍👩‍👧 and 漢字かな交じり文",
    "it's they'll WE'RE 1234 5.6e7   three spaces\n\n\nlines  ",
    "<|endoftext|> is only text",
    "\0" * 130,
]


def random_text(seed, num_words):
    """Generate random words. Texts from different seeds share at most a few consecutive words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghilmnoprstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def mutate(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def ascii_lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text):
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def add_clashing_columns(df):
    """Add columns whose names collide with those used by the operators."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs and add the clashing columns."""
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    return add_clashing_columns(spark.createDataFrame(pa.table(columns)))


def read_documents(folder):
    """Read (doc_id, text) pairs from the documents table in a folder."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/documents.parquet")
        .select([0, 1])
        .to_pylist()
    ]


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows):
    """Sort rows by ``repr`` so that the order depends only on their values."""
    return sorted(rows, key=repr)
