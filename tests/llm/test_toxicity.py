import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from indicator_mart.llm import jobs
from indicator_mart.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_same_columns,
    make_documents_df,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_sentences(seed: int, n_sentences: int) -> str:
    return " ".join(f"{generate_text((seed, n), 8)}." for n in range(n_sentences))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels. Every fourth document has a synthetic insult with a unique suffix."""
    rows = [
        (n, generate_sentences(n, 6) + (f" w{n} grumbl{n} w1." if n % 4 == 0 else ""))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (900, 1),
    ]
    return make_documents_df(spark, [*rows, *rows[:5], (900, None)]), table(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity(*corpus)


def test_locates_single_toxic_sentence_in_long_document(spark, model):
    toxic_sentence = "w7 GRUMBLING w9"
    text = f"Déjà vu! {generate_sentences(1000, 20_000)} {toxic_sentence}? {generate_sentences(1001, 3)}"
    [row] = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.score > 0.5
    assert [text[start:end] for start, end in row.offending] == [toxic_sentence]


def test_insults_that_cooccur_in_training_are_detected_individually(spark):
    # Synthetic insults: every toxic document contains the first one and three of the others.
    insults = [f"{letter}rumbler" for letter in "bcdfgkpt"]

    def generate_toxic_sentences(n: int) -> str:
        selected = [insults[0], *(insults[1 + (n + k) % 7] for k in range(3))]
        return "".join(
            f" {generate_text((n, insult), 5)} {insult}." for insult in selected
        )

    docs = make_documents_df(
        spark,
        [
            (n, generate_sentences(n, 20) + generate_toxic_sentences(n) * (n % 4 == 0))
            for n in range(400)
        ],
    )
    model = train_toxicity(
        docs, table(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    unseen_docs = make_documents_df(
        spark,
        [(1, f"You {insult}. {generate_sentences(1000, 20)}") for insult in insults],
    )
    for row in score_toxicity(unseen_docs, model).collect():
        assert row.score > 0.5 and row.offending == [(0, 12)]


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_sentences(2000, 9)),
        (4, generate_sentences(2000, 9)),
        (None, "w1"),
    ]
    docs = make_documents_df(
        spark, [*clean_rows, (5, "you grumbler"), (None, "grumbles")]
    )
    scores = collect_sorted_rows(score_toxicity(docs, model), "doc_id", "score")
    assert len(scores) == 8 and scores[2:5] == [(1, 0), (2, 0), (3, 0)]
    filtered_docs = drop_toxic(docs, model)
    assert collect_sorted_rows(filtered_docs) == collect_sorted_rows(
        make_documents_df(spark, clean_rows)
    )
    assert_same_columns(filtered_docs, docs)


def test_training_does_not_depend_on_partitioning(corpus, model):
    retrained = train_toxicity(*(df.repartition(3) for df in corpus))
    assert retrained.weights.tolist() == model.weights.tolist()


@pytest.mark.parametrize(
    ("labelled", "training"),
    [
        ("false", TrainingConfig()),
        ("toxic = 0 AND doc_id > 4", TrainingConfig()),
        ("toxic = 1", TrainingConfig()),
        ("doc_id = 900", TrainingConfig()),
        ("true", TrainingConfig(max_documents=1)),
        ("true", TrainingConfig(max_bytes=1)),
    ],
)
def test_model_with_too_few_examples_flags_nothing(corpus, labelled, training):
    docs, labels = corpus
    model = train_toxicity(docs, labels.filter(labelled), training)
    assert drop_toxic(docs, model).count() == docs.count()


def test_precision_and_recall_on_held_out_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = jobs.compute_toxicity_scores(spark, data_dir).filter("held_out")
    true_positives, predicted_positives, actual_positives = (
        scores.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .agg(F.sum(col("predicted") * col("toxic")), F.sum("predicted"), F.sum("toxic"))
        .first()
    )
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.8 * actual_positives > 0
    )
