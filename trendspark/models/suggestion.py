"""Hashtag suggestions based on a text's context words."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.analytics.hashtags import extract_tagged_passages
from trendspark.functions.text import context_words, decode_utf8, space_pieces
from trendspark.functions.times import utc_day
from trendspark.models.vote_tally import top_k_tags
from trendspark.operators.grouping import aggregate
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize, materialize_measured

RECORD_KEY = ["partition_no", "offset_no"]

# Sentinel token appended to every text. Real words are never empty, so it cannot collide.
_EVERY_TEXT = ""


def split_at_last_day(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ``text`` of tagged, non-retweet records into earlier days and the last day."""
    texts = records.withColumn("text", decode_utf8(F.col("payload")))
    eligible = texts.filter(
        F.col("text").contains("#") & ~F.col("text").startswith("RT @")
    )
    day = F.unix_date(utc_day(F.col("sent_at"))).alias("day")
    examples, metrics = materialize_measured(
        eligible.select(*RECORD_KEY, day, "text"), last_day=F.max("day")
    )
    is_last_day = F.col("day") == F.lit(metrics["last_day"])
    return examples.filter(~is_last_day), examples.filter(is_last_day)


@dataclass(frozen=True)
class TagSuggester:
    """Weighted voting model: each word votes for tags it co-occurs with more often than chance."""

    votes: DataFrame
    priors: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, discount: float = 0.75, shrinkage: int = 10
    ) -> "TagSuggester":
        """Estimate from tagged ``text`` rows how much each word increases each tag's probability.

        ``discount`` and ``shrinkage`` downweight rare pairs and rare words. Only the increase above
        a noise threshold counts: the largest increase expected by chance across this many tags.
        Words that are independent of the tags therefore get no votes, while any real association,
        however weak, is learned given enough examples.
        """
        passages, metrics = materialize_measured(
            extract_tagged_passages(examples, "text", space_pieces), rows=F.count("*")
        )
        tagged = passages.select(F.explode("tags").alias("tweet_word"), "words")
        prior = F.count("*") / max(metrics["rows"], 1)
        priors = materialize(tagged.groupBy("tweet_word").agg(prior.alias("prior")))
        tokens = passages.select(F.explode("words").alias("word"))
        word_counts = materialize(aggregate(tokens, ["word"], uses="count(*)"))

        tag_word_pairs = tagged.select("tweet_word", F.explode("words").alias("word"))
        cooccurrences = tag_word_pairs.groupBy("word", "tweet_word").count()
        cooccurrences = lookup_join(cooccurrences, word_counts, "word", weight="uses")
        cooccurrences = lookup_join(cooccurrences, priors, "tweet_word", weight="prior")
        expected = F.col("uses") * F.col("prior")
        noise_threshold = F.sqrt(
            2 * math.log(max(priors.count(), 1)) * expected * (1 - F.col("prior"))
        )
        excess = F.col("count") - discount - expected - noise_threshold
        weighted = cooccurrences.withColumn(
            "weight", excess / (F.col("uses") + shrinkage)
        )
        votes = weighted.filter(F.col("weight") > 0)
        return cls(
            materialize(votes.select("word", "tweet_word", "prior", "weight")), priors
        )

    def suggest(self, texts: DataFrame, key_cols: list[str], k: int = 3) -> DataFrame:
        """Return the top ``k`` tags for each ``text``, without using its existing tags as input.

        The most frequent tags are always candidates, so a text of unseen words falls back to them.
        """
        most_frequent = self.priors.orderBy(F.desc("prior"), "tweet_word").limit(k)
        fallback_votes = most_frequent.withColumns(
            {"word": F.lit(_EVERY_TEXT), "weight": F.lit(0.0)}
        )
        votes = self.votes.unionByName(fallback_votes)
        words = F.array_append(context_words(space_pieces(F.col("text"))), _EVERY_TEXT)
        return top_k_tags(
            texts.select(*key_cols, words.alias("words")), votes, key_cols, k
        )
