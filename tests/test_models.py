"""Evaluate models on held-out data and check their output invariants."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.odd_archive import START_TIME, generate_edge_case_tables, write_archive
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_rows,
    run_sql,
)
from threadflow.jobs import layers, models, models_sql, terms_sql
from threadflow.models import neighbours, topics
from threadflow.models.hot_posts import predict_hot
from threadflow.models.sentiment import SentimentModel
from threadflow.operators.word_lists import InlineWords
from threadflow.plans.comments import clean_comments
from threadflow.plans.sightings import MESSAGE_ORDER_COLUMNS, sightings
from threadflow.schemas import (
    LOG_POSITION_SCHEMA,
    LOG_POSITION_COLUMNS,
    SENTIMENT_LABELS_SCHEMA,
)
from threadflow.sources.archive import Archive
from threadflow.workspace import stage

TOPIC_DISTRIBUTION_SCHEMA = "post_id long, weights array<double>"


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, Counter]:
    shared_terms_sql = "SELECT post_id, term, tf FROM counts QUALIFY count(*) OVER (PARTITION BY term) >= 2"
    term_counts_by_post = defaultdict(Counter)
    for post_id, term, tf in collect_rows(
        run_sql(sample_dir, f"WITH {terms_sql.TERM_COUNTS_CTE} {shared_terms_sql}")
    ):
        term_counts_by_post[post_id][term] = tf
    return term_counts_by_post


@pytest.fixture(scope="module")
def topic_run(spark, sample_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("topics")
    return (
        models.topic_model_terms(spark, sample_dir, out_dir).toPandas(),
        f"{out_dir}/topic_model",
    )


@pytest.fixture(scope="module")
def mixes(spark, sample_dir, topic_run):
    distributions_df = models.post_topic_mix(spark, sample_dir, model_dir=topic_run[1])
    return distributions_df.toPandas().set_index(["post_id", "topic_id"]).sort_index()


def test_top_terms_of_same_topic_co_occur(topic_run, documents):
    top_terms_pdf = topic_run[0].sort_values(["topic_id", "rank"])
    assert (
        list(top_terms_pdf["rank"]) == list(range(1, 11)) * 10
        and top_terms_pdf.term.nunique() >= 40
    )
    for _, probabilities in top_terms_pdf.groupby("topic_id").probability:
        assert probabilities.is_monotonic_decreasing
        assert 0 < probabilities.min() < probabilities.sum() <= 1
    posts_by_term = {
        term: {post_id for post_id in documents if term in documents[post_id]}
        for term in top_terms_pdf.term
    }
    similarities = defaultdict(list)
    for left, right in combinations(top_terms_pdf.itertuples(), 2):
        if left.term != right.term:
            similarity = jaccard(posts_by_term[left.term], posts_by_term[right.term])
            similarities[left.topic_id == right.topic_id].append(similarity)
    assert mean(similarities[True]) >= 2 * mean(similarities[False])


def test_posts_with_same_dominant_topic_share_terms(mixes, documents):
    weights = mixes.weight.unstack()
    assert np.allclose(weights.sum(axis=1), 1, atol=1e-9) and weights.shape[1] == 10
    token_counts = mixes.n_tokens.groupby("post_id").max().to_dict()
    assert token_counts == {
        post_id: term_counts.total() for post_id, term_counts in documents.items()
    }
    dominant_topics = weights.idxmax(axis=1).to_dict()
    pairs = [
        (
            dominant_topics[left] == dominant_topics[right],
            jaccard(documents[left].keys(), documents[right].keys()),
        )
        for left, right in combinations(documents, 2)
    ]
    within_topic_similarity = np.mean(
        [similarity for same_topic, similarity in pairs if same_topic]
    )
    assert within_topic_similarity >= 2 * np.mean(
        [similarity for _, similarity in pairs]
    )


def test_retraining_reproduces_saved_topic_model(spark, sample_dir, mixes):
    retrained_pdf = (
        models.post_topic_mix(spark, sample_dir)
        .toPandas()
        .sort_values(["post_id", "topic_id"])
    )
    assert np.allclose(retrained_pdf.weight, mixes.weight, atol=1e-8)


def test_weighted_topic_polarities_sum_to_weekly_polarity(spark, odd_dir):
    trends_pdf = models.topic_trends(spark, odd_dir).toPandas()
    assert trends_pdf.week.nunique() > 1
    for week, week_pdf in trends_pdf.groupby("week"):
        assert week.weekday() == 0 and sorted(week_pdf.topic_id) == list(range(10))
        assert week_pdf.share.sum() == pytest.approx(1)
        assert week_pdf.share @ week_pdf.topic_polarity == pytest.approx(
            week_pdf.week_polarity.iloc[0]
        )


def test_weekly_trends_use_latest_version_of_posts_with_shared_terms(spark, tmp_path):
    monday = START_TIME.timestamp()
    snapshots = [
        (1, 0, "tax awful", monday),
        (1, 1, "tax good", monday),
        (2, 0, "tax not good like", monday + 7 * 86_400 - 1),
        (3, 0, "rent tax awful", monday - 1),
        (4, 0, "bad alone", monday),
        (5, 0, "rent", None),
    ]
    posts = [
        {
            "post_id": post_id,
            "polled_at": START_TIME.replace(hour=hour),
            "selftext": body,
            "created_utc": created_utc,
        }
        for post_id, hour, body, created_utc in snapshots
    ]
    data_dir = write_archive(
        tmp_path, generate_edge_case_tables() | {"forum_posts": posts}
    )
    trends_df = models.topic_trends(spark, data_dir).select(
        "week", "n_posts", "week_polarity"
    )
    assert_rows_equal(
        trends_df, [(date(2025, 3, 3), 1, -3.0), (date(2025, 3, 10), 2, 0.5)] * 10
    )


def test_topic_shares_and_polarities_are_weighted_means(spark):
    distributions_df = create_df(
        spark,
        [(1, [0.75, 0.25, 0.0]), (2, [0.25, 0.75, 0.0])],
        TOPIC_DISTRIBUTION_SCHEMA,
    )
    scored_df = create_df(
        spark,
        [(1, 0.0, 4), (2, 0.0, -2)],
        "post_id long, created_utc double, polarity_sum long",
    )
    trends_df = topics.compute_weekly_trends(distributions_df, scored_df).select(
        "topic_id", "share", "topic_polarity"
    )
    assert_rows_equal(trends_df, [(0, 0.5, 2.5), (1, 0.5, -0.5), (2, 0.0, None)])


def test_topic_model_trains_on_every_document_and_term(spark):
    n_documents = 3000
    term_counts_df = spark.range(n_documents).selectExpr(
        "id AS post_id", "string(id) AS term", "5L AS tf"
    )
    vocabulary_df = spark.range(n_documents + 1).selectExpr(
        "string(id) AS term", "id AS term_id"
    )
    model = topics.TopicModel.fit(
        topics.Corpus.encode(term_counts_df, vocabulary_df, n_documents + 1), n_topics=2
    )
    *used_term_weights, unused_term_weight = (
        model.lda.topicsMatrix().toArray().sum(axis=1)
    )
    assert np.allclose(used_term_weights, 5) and unused_term_weight == 0


def test_fit_rejects_topic_model_too_large_for_inference(spark):
    corpus = topics.Corpus(spark.range(0), topics.MAX_WEIGHTS, spark.range(0))
    with pytest.raises(ValueError, match="ask for fewer topics"):
        topics.TopicModel.fit(corpus)


def test_selects_topic_count_with_lowest_perplexity(spark, sample_dir):
    result_pdf = models.topic_count_selection(
        spark, sample_dir, sizes=[2, 10]
    ).toPandas()
    assert (
        sorted(result_pdf.n_topics) == [2, 10]
        and result_pdf.n_scored_tokens.nunique() == 1
    )
    assert list(result_pdf.chosen) == list(
        result_pdf.perplexity == result_pdf.perplexity.min()
    )
    assert np.allclose(
        np.log(result_pdf.perplexity) * result_pdf.n_scored_tokens,
        -result_pdf.log_likelihood,
    )


def test_held_out_evaluation_rejects_underfitting_topic_count(spark):
    term_counts_df = spark.range(600 * 16).selectExpr(
        "id DIV 16 AS post_id",
        "id DIV 16 % 6 || '-' || pmod(hash(id), 20) AS term",
        "3L AS tf",
    )
    comparison_df = topics.compare_topic_counts(term_counts_df.distinct(), [2, 8])
    assert_rows_equal(
        comparison_df.select("n_topics", "chosen"), [(2, False), (8, True)]
    )


@pytest.mark.parametrize(
    ("tables", "examples", "margin"),
    [("sample_dir", 500, 0.05), ("large_dir", 5000, 0.2)],
)
def test_classifier_beats_majority_class_baseline(
    request, spark, tmp_path, tables, examples, margin
):
    data_dir = request.getfixturevalue(tables)
    predictions_pdf = models.sentiment_classifier(spark, data_dir, tmp_path).toPandas()
    assert (predictions_pdf.split == "train").sum() >= examples
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    is_correct = test_pdf.actual == test_pdf.predicted
    assert (
        is_correct.mean() >= test_pdf.actual.value_counts(normalize=True).max() + margin
    )
    assert predictions_pdf.confidence.between(1 / 3, 1).all()
    assert (
        len(predictions_pdf)
        == clean_comments(Archive(spark, data_dir).comments()).count()
    )
    expected_metrics = [
        (
            label,
            *map(
                float,
                [
                    is_correct[test_pdf.predicted == label].mean(),
                    class_is_correct.mean(),
                    is_correct.mean(),
                ],
            ),
        )
        for label, class_is_correct in is_correct.groupby(test_pdf.actual)
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/held_out_metrics"), expected_metrics
    )


def test_classifier_keeps_rare_words_and_treats_negated_words_as_separate_features(
    spark,
):
    comments_df = create_df(
        spark,
        [(1, "Splendid"), (2, "not splendid"), (3, "")],
        "comment_id long, body string",
    )
    labels = [(1, "positive", False), (2, "negative", False)]
    model = SentimentModel.fit(
        comments_df, create_df(spark, labels, SENTIMENT_LABELS_SCHEMA)
    )
    predictions = {row.comment_id: row for row in model.predict(comments_df).collect()}
    assert [predictions[comment_id].predicted for comment_id in (1, 2)] == [
        "positive",
        "negative",
    ]
    assert predictions[1].confidence == pytest.approx(
        2 * 2 / 4 / (2 * 2 / 4 + 2 * 1 / 5 + 1 * 1 / 3)
    )
    assert predictions[3].confidence == pytest.approx(2 / 5)


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir):
    archive = Archive(spark, odd_dir)
    comments_df = clean_comments(archive.comments())
    labels_df = archive.labels()
    altered_labels_df = labels_df.withColumn(
        "sentiment", expr("if(holdout, 'negative', sentiment)")
    )
    assert_rows_equal(
        *(
            SentimentModel.fit(comments_df, df).predict(comments_df)
            for df in (labels_df, altered_labels_df)
        )
    )


def test_streaming_predictions_match_batch_model_for_every_text(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        scored_df = models.sentiment_stream_scoring(spark, odd_dir, tmp_path)
    text_count_df = layers.silver_clean(spark, odd_dir).selectExpr(
        "count(post_body) + sum(n_comments)"
    )
    assert scored_df.count() == text_count_df.first()[0]
    archive = Archive(spark, odd_dir)
    model = SentimentModel.fit(clean_comments(archive.comments()), archive.labels())
    assert_rows_equal(
        scored_df, model.predict(scored_df.drop("predicted", "confidence"))
    )


def test_words_with_similar_contexts_are_nearest_neighbours(spark):
    context_by_word = {"tax": "money", "levy": "money", "tram": "ride", "bus": "ride"}
    bodies = [
        (f"{context}{n} {word} {context}{n + 1}",)
        for word, context in context_by_word.items()
        for n in range(15)
    ]
    watch_terms_df = create_df(
        spark, [("tax",), ("tram",), ("bus",), ("unheard",)], "term string"
    )
    texts_df = create_df(spark, bodies, "body string")
    context_counts_df = neighbours.count_word_contexts(texts_df, InlineWords([]))
    neighbours_df = neighbours.find_similar_words(
        neighbours.word_vectors(context_counts_df), watch_terms_df, limit=1
    )
    assert_rows_equal(
        neighbours_df.select("term", "neighbour", "watched"),
        [("tax", "levy", False), ("tram", "bus", True), ("bus", "tram", True)],
    )


def test_nearest_neighbours_recover_subjects_without_supervision(spark, large_dir):
    watch_terms_df = Archive(spark, large_dir).watch_terms()
    neighbours_df = stage(models.watch_term_neighbours(spark, large_dir))
    assert_matches_sql(neighbours_df, large_dir, models_sql.NEAREST_WORD_NEIGHBOURS)
    neighbour_subjects_df = watch_terms_df.withColumnRenamed("term", "neighbour")
    same_subject_df = neighbours_df.join(watch_terms_df, "term").join(
        neighbour_subjects_df, neighbour_subjects_df.columns
    )
    assert (
        same_subject_df.select("term").distinct().count()
        > watch_terms_df.select("term").distinct().count() / 2
    )


def test_hot_post_prediction_meets_minimum_auc(spark, large_dir):
    predictions_pdf = models.hot_post_prediction(spark, large_dir).toPandas()
    positive_probs, negative_probs = (
        predictions_pdf.probability[predictions_pdf.became_hot == label].values
        for label in (True, False)
    )
    assert np.mean(np.sign(positive_probs[:, None] - negative_probs)) / 2 + 0.5 >= 0.7


def test_recent_post_predictions_use_only_first_observation_in_new_listing(
    spark, sample_dir
):
    messages_df = Archive(spark, sample_dir).messages()
    key_columns = ["url", "created"]
    recent_df = sightings(messages_df, "category").where(
        col("created") >= models.TRAINING_CUTOFF
    )
    observations_pdf = recent_df.toPandas().sort_values(list(MESSAGE_ORDER_COLUMNS))
    first_new_pdf = observations_pdf[
        observations_pdf.category == "new"
    ].drop_duplicates(key_columns)
    hot_post_keys = set(
        observations_pdf[observations_pdf.category == "hot"][key_columns].itertuples(
            index=False
        )
    )
    excluded_positions_df = create_df(
        spark,
        observations_pdf.drop(first_new_pdf.index)[
            list(LOG_POSITION_COLUMNS)
        ].values.tolist(),
        LOG_POSITION_SCHEMA,
    )
    full_pdf, filtered_pdf = (
        predict_hot(df, models.TRAINING_CUTOFF)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
        for df in (
            messages_df,
            messages_df.join(
                excluded_positions_df, list(LOG_POSITION_COLUMNS), "left_anti"
            ),
        )
    )
    assert full_pdf.became_hot.to_dict() == {
        key: key in hot_post_keys
        for key in first_new_pdf[key_columns].itertuples(False)
    }
    assert full_pdf.became_hot.any() and not filtered_pdf.became_hot.any()
    assert np.allclose(full_pdf.probability, filtered_pdf.probability, atol=1e-6)


def test_hot_post_probability_defaults_to_half_without_training_data(spark, odd_dir):
    predictions_df = predict_hot(
        Archive(spark, odd_dir).messages(), models.TRAINING_CUTOFF.replace(year=1960)
    )
    assert {row.probability for row in predictions_df.collect()} == {0.5}


@pytest.mark.parametrize(
    "job",
    [
        models.topic_model_terms,
        models.topic_trends,
        models.sentiment_classifier,
        models.watch_term_neighbours,
        models.hot_post_prediction,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_tables_produce_empty_results(spark, empty_dir, job):
    assert_rows_equal(job(spark, empty_dir), [])
