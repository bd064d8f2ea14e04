"""Predict a campaign's hierarchy chapter from the words in its delivery rows.

Each word votes for the chapter it co-occurs with most often. Votes are weighted by the cube of the word's precision,
so one discriminative word outweighs many common ones, a case that naive Bayes handles poorly on a few hundred
campaigns. The model is a DataFrame with one row per word; training and inference use aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by, group_sum
from tidemill.operators.holdout import held_out
from tidemill.operators.joins import join_on
from tidemill.runtime import materialize

TEXT_COLUMNS = [
    "campaign_name",
    "product_code_brand_name",
    "campaign_objective",
    "campaign_target",
]

# Pseudocount of campaigns added to the precision denominator to down-weight rare words.
_SMOOTHING = 2.0


def suggest_chapters(delivery: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return a ``suggested_chapter`` and ``confidence`` for each delivered campaign, alongside its ``known_chapter``.

    One fifth of the labeled campaigns are flagged ``held_out`` and excluded from training to evaluate accuracy.
    """
    text_counts = materialize(
        count_by(
            delivery.filter("campaign_id IS NOT NULL"), ["campaign_id", *TEXT_COLUMNS]
        )
    )
    row_counts = text_counts.groupBy("campaign_id").agg(
        F.sum("row_count").alias("campaign_rows")
    )
    campaigns = materialize(
        join_on(row_counts, _known_chapters(hierarchy), ["campaign_id"], "left")
    )
    is_labeled = F.col("known_chapter").isNotNull()
    campaigns = campaigns.withColumn(
        "held_out", is_labeled & held_out(campaigns.filter(is_labeled), ["campaign_id"])
    )

    row_share = F.col("row_count") / F.col("campaign_rows")
    word_features = materialize(
        join_on(_word_counts(text_counts), campaigns, ["campaign_id"]).withColumn(
            "share", row_share
        )
    )
    is_training = is_labeled & ~F.col("held_out")
    suggestions = _predict_chapters(
        word_features, _train(word_features.filter(is_training))
    )
    predictions = join_on(
        campaigns.drop("campaign_rows"), suggestions, ["campaign_id"], "left"
    )

    # Campaigns with no in-vocabulary words fall back to the majority class, modeled as a word shared by all campaigns.
    fallback = _train(
        campaigns.filter(is_training).selectExpr(
            "'' AS word", "known_chapter", "1D AS share"
        )
    ).first()
    return (
        predictions.fillna(
            {"suggested_chapter": fallback.chapter, "confidence": fallback.precision}
        )
        if fallback
        else predictions
    )


def compute_holdout_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return a single row with the number of holdout campaigns and the prediction accuracy on them."""
    return suggestions.filter("held_out").agg(
        F.count("*").alias("campaigns"),
        F.expr("avg(int(suggested_chapter = known_chapter)) AS accuracy"),
    )


def _known_chapters(hierarchy: DataFrame) -> DataFrame:
    """Return each campaign's non-empty chapter from the cleaned hierarchy, or null if it has more than one."""
    by_campaign = hierarchy.filter("chapter != ''").groupBy("campaign_id")
    return by_campaign.agg(
        F.expr("if(min(chapter) = max(chapter), min(chapter), NULL) AS known_chapter")
    )


def _word_counts(text_counts: DataFrame) -> DataFrame:
    """Tokenize the text columns and count the delivery rows containing each word, per campaign."""
    tokens = F.split(F.lower(F.concat_ws(" ", *TEXT_COLUMNS)), r"[^\p{L}\p{N}]+")
    exploded = text_counts.withColumn(
        "word", F.explode(F.array_except(tokens, F.lit([""])))
    )
    return group_sum(exploded, ["campaign_id", "word"], "row_count")


def _train(word_features: DataFrame) -> DataFrame:
    """Compute each word's top chapter and precision, weighting campaigns by the share of their rows containing it."""
    cooccurrences = word_features.groupBy("word", "known_chapter").agg(
        F.round(F.sum("share"), 9).alias("campaigns")
    )
    return cooccurrences.groupBy("word").agg(
        F.expr("max(struct(campaigns, known_chapter)).known_chapter AS chapter"),
        (F.max("campaigns") / (F.sum("campaigns") + _SMOOTHING)).alias("precision"),
    )


def _predict_chapters(word_features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each campaign's chapter. Confidence is the top chapter's precision-weighted votes over total votes."""
    votes = join_on(word_features, model, ["word"]).withColumn(
        "vote", F.expr("share * pow(precision, 3)")
    )
    chapter_scores = votes.groupBy("campaign_id", "chapter").agg(
        F.sum("vote").alias("votes"), F.expr("sum(vote * precision) AS trusted_votes")
    )
    top_chapter = F.max(F.struct("votes", "chapter", "trusted_votes"))
    return chapter_scores.groupBy("campaign_id").agg(
        top_chapter["chapter"].alias("suggested_chapter"),
        (top_chapter["trusted_votes"] / F.sum("votes")).alias("confidence"),
    )
