"""Synthetic text and edge-case rows for the corpus tests."""

from random import Random

from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "the ing wh er ed ly sh ou an st ea or".split(),
    "de": "sch ung ein ä keit ver ch tz ge ü lich pf".split(),
    "fr": "eau é que ment oi ç aux tre elle ier è le".split(),
}

# Every column name that an operator adds or uses, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = """
    score Rejected lang_pred n_words n_hit n_removed kept_text removed_spans item_ids hit_spans
    good_share line_scores n_blocks key id node row identity buckets label draw count vector length
    piece ids start offset sequence_id class_id kept document paragraph words copy a.b c`d
""".split()


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + (i % 3 > 0)] = [f"edit{rng.randrange(10**6)}"] * (i % 3 < 2)
    return " ".join(words)


def documents(spark, rows):
    """Build a multi-partition documents DataFrame from (doc_id, text) or (doc_id, text, lang)."""
    full_rows = [
        (*row, None)[:3] + ("web", row[1] and len(row[1]) or 0) for row in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, full_rows).repartition(3)


def add_conflicting_columns(df):
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *[lit("extra").alias(name) for name in extra_columns])


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by ``df``'s first column, unwrapping single values."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def reference_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    component_ids = {node: node for node in ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
