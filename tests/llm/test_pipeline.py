"""Every stage of the corpus pipeline on made-up documents with odd rows and columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the stages use for their own results.
CLASHING = (
    "words kept component_id n_shingles n_words n_removed kept_text size source_size target copies copy taken ids decoded n_tokens "
    "place slot time total due h start block spans cut text_key others"
).split()


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(11)
    vocabulary = [f"word{i}" for i in range(2000)]
    passage = " ".join(rng.choices(vocabulary, k=80))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(150, 400))) for _ in range(30)]
    texts[7] = texts[3]
    texts[20] = f"{texts[20]} {passage}"
    texts[21] = f"{passage} {texts[21]}"
    texts += [None, "", " \n ", "too short", passage]
    rows = [(i, text, "en", None if i % 5 == 0 else f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)]
    rows.append(rows[5])
    rows += [(None, texts[0] + " without a key", "en", "s0", 1), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def run_stages(spark, docs):
    """Result of every stage, each given what the one before it kept."""
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = out[name] = stage(spark, docs, "").cache()
        docs.count()
    return out


def test_stages_keep_good_documents_once(spark, documents):
    out = run_stages(spark, documents)
    ids = {name: [row["doc_id"] for row in df.select("doc_id").collect()] for name, df in out.items()}
    assert set(range(30)) | {34} == set(ids["quality_rules"]) - {None}
    assert 3 in ids["near_duplicates"] and 7 not in ids["near_duplicates"]
    # The passage stays in the first document that has it; the one that holds nothing else goes.
    assert {20, 21} <= set(ids["repeated_passages"]) and 34 not in ids["repeated_passages"]
    assert all(out[name].columns == documents.columns for name in list(out)[:-1])
    mixed = {row["doc_id"]: row["text"] for row in out["source_mix"].collect()}
    assert {row["doc_id"]: row["text"] for row in out["token_ids"].collect()} == mixed
    assert 1 <= out["source_mix"].where("doc_id = 5").count() <= 6
    assert out["token_ids"].count() == out["source_mix"].count() > 0


def test_stages_take_columns_with_names_of_their_own(spark, documents):
    plain = run_stages(spark, documents)
    wide = run_stages(spark, documents.withColumns({name: F.lit(f"own {name}") for name in CLASHING}))
    for name, df in plain.items():
        found = sorted(map(str, wide[name].select("doc_id", "text").collect()))
        assert found == sorted(map(str, df.select("doc_id", "text").collect())), name
    assert wide["source_mix"].where("copy <> 'own copy'").isEmpty()


def test_stages_take_an_empty_table(spark, documents):
    assert all(df.isEmpty() for df in run_stages(spark, documents.limit(0)).values())
