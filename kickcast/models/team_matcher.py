"""Fuzzy matching of odds service team names to canonical names, trained on confirmed mappings.

A logistic regression scores pairs of an odds name and a canonical name from the same league. Its
features are string similarities and the words found in only one of the names. This lets it learn
that ``Utd`` means ``United``, and that ``FC`` can be omitted but ``U21`` cannot.

A team's score is the predicted probability times an overlap factor that penalizes teams missing the
odds name's rare words. The factor is an upper bound on the score, so candidates sharing only common
words are pruned unless they could still beat or tie the current best match.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickcast.functions.columns import evaluate_once
from kickcast.functions.similarity import jaccard
from kickcast.functions.squads import normalize_team_name
from kickcast.functions.text import char_ngrams, trim_to_null, words
from kickcast.models.mllib import fit_stages
from kickcast.models.store import ModelStore
from kickcast.operators.ordering import first_per_group
from kickcast.parallelism import prepare_for_skew_join, tiled_join
from kickcast.scratch import materialize

ODDS_TEAM_KEY = ["league_name", "odds_team_name"]
CANONICAL_TEAM_KEY = ["league_name", "team_name"]
_LINK_KEY = [*ODDS_TEAM_KEY, "team_name"]
_BLOCKING_KEY = ["league_name", "hint"]

# Token overlap, weighted by inverse frequency, at which the probability is no longer penalized.
_FULL_CREDIT_SHARE = 0.25
# Minimum score upper bound for first-pass candidates. Affects the cost of matching, not its result.
_FIRST_PASS_THRESHOLD = 0.25
# Round scores so that floating-point summation order during training cannot affect tiebreaks.
_DECIMALS = 6
_NUM_EDIT_FEATURES = 2**11
_SIMILARITY_FEATURES = [
    "shared_trigrams",
    "shared_words",
    "same_text",
    "same_plain_name",
    "same_capitals",
]


def train_team_matcher(
    team_names: DataFrame, is_train: Column, store: ModelStore
) -> DataFrame:
    """Train and save the matcher on the leagues selected by ``is_train``, then match the rest.

    ``is_train`` is a predicate on ``league_name``. Held-out mappings are used only for evaluation.
    """
    names = team_names.select(*[trim_to_null(name).alias(name) for name in _LINK_KEY])
    mappings = materialize(names.dropna().distinct().withColumn("label", F.lit(1.0)))

    def with_labels(df: DataFrame) -> DataFrame:
        return df.join(mappings, _LINK_KEY, "left").fillna(0.0, "label")

    examples = materialize(
        with_labels(_CandidateSearch(mappings.filter(is_train), names).likely_pairs())
    )
    if examples.isEmpty():
        raise ValueError("There is no confirmed mapping to learn from.")
    model = fit_stages(
        examples,
        HashingTF(
            inputCol="edits", outputCol="edit_counts", numFeatures=_NUM_EDIT_FEATURES
        ),
        VectorAssembler(
            inputCols=["edit_counts", *_SIMILARITY_FEATURES], outputCol="features"
        ),
        LogisticRegression(
            family="binomial", regParam=1e-4, standardization=False, maxIter=25
        ),
    )
    predictions = materialize(match_teams(model, mappings.filter(~is_train), names))
    scores = with_labels(predictions).agg(
        F.count("*").alias("names"), F.avg("label").alias("accuracy")
    )
    store.publish(model.save, scores.first().asDict())
    return predictions


def match_teams(
    model: PipelineModel, odds_teams: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the best ``team_name`` in the league for each odds name, with its ``score``."""

    def select_best(scored: DataFrame) -> DataFrame:
        return first_per_group(scored, ODDS_TEAM_KEY, [F.desc("score"), "team_name"])

    search = _CandidateSearch(odds_teams, teams)
    best_matches = materialize(select_best(_score_pairs(model, search.likely_pairs())))
    return select_best(
        best_matches.unionByName(_score_pairs(model, search.challengers(best_matches)))
    )


def score_all_teams(
    model: PipelineModel, odds_teams: DataFrame, teams: DataFrame
) -> DataFrame:
    """Score every team in the league without pruning. Intended for reviewing a few odds names."""
    search = _CandidateSearch(odds_teams, teams)
    return _score_pairs(model, search.pairs(search.probes))


class _CandidateSearch:
    """Generates candidate pairs from a per-league inverted index of blocking tokens (``hint``).

    An odds name has one token per word: the word itself or, if no team contains it, its rarest
    n-gram. It also has the empty token, which matches every team in the league. A token's ``reach``
    is the upper bound on the score of a team that has none of the name's rarer tokens.
    """

    def __init__(self, odds_teams: DataFrame, teams: DataFrame):
        odds_names = odds_teams.select(*ODDS_TEAM_KEY).dropna().distinct()
        canonical_names = teams.select(*CANONICAL_TEAM_KEY).dropna().distinct()
        token = F.explode(
            _name_blocking_tokens(normalize_team_name("team_name"))
        ).alias("hint")
        self.postings = materialize(canonical_names.select("*", token))
        token_counts = self.postings.groupBy(*_BLOCKING_KEY).agg(
            F.count("*").alias("teams")
        )

        odds_words = odds_names.withColumn(
            "word", F.explode(_words(normalize_team_name("odds_team_name")))
        )
        odds_tokens = odds_words.withColumn(
            "hint", F.explode(_word_blocking_tokens(F.col("word")))
        )
        token_priority = [F.col("hint") != F.col("word"), "teams", "hint"]
        indexed_tokens = odds_tokens.join(
            prepare_for_skew_join(token_counts), _BLOCKING_KEY
        )
        best_tokens = first_per_group(
            indexed_tokens, [*ODDS_TEAM_KEY, "word"], token_priority
        )

        name_window = Window.partitionBy(*ODDS_TEAM_KEY)
        cumulative_window = name_window.orderBy(F.desc("teams"), "hint")
        inverse_freq = 1 / F.col("teams")
        weighted = best_tokens.withColumn(
            "share", inverse_freq / F.sum(inverse_freq).over(name_window)
        )
        upper_bound = _overlap_credit(F.sum("share").over(cumulative_window)).alias(
            "reach"
        )
        tokens = F.sort_array(
            F.collect_list(F.struct("share", "hint")).over(name_window)
        ).alias("hints")
        self.probes = materialize(
            weighted.select(*ODDS_TEAM_KEY, "hint", "teams", upper_bound, tokens)
        )

    def likely_pairs(self) -> DataFrame:
        return self.pairs(self.probes.filter(F.col("reach") >= _FIRST_PASS_THRESHOLD))

    def challengers(self, best_matches: DataFrame) -> DataFrame:
        """Return second-pass candidates that could beat or tie a name's current best match."""
        remaining = self.probes.filter(F.col("reach") < _FIRST_PASS_THRESHOLD).join(
            best_matches, ODDS_TEAM_KEY
        )
        return self.pairs(
            remaining.filter(F.col("reach") >= F.col("score") - 10**-_DECIMALS)
        )

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Look up the probes in the index with a tiled join and compute features for each pair."""
        probes = materialize(probes.select(*ODDS_TEAM_KEY, "hint", "teams", "hints"))
        size_aggs = [
            F.count("*").alias("left_rows"),
            F.max("teams").alias("right_rows"),
        ]
        block_sizes = prepare_for_skew_join(
            probes.groupBy(*_BLOCKING_KEY).agg(*size_aggs)
        )
        candidates = tiled_join(
            probes.join(block_sizes, _BLOCKING_KEY),
            self.postings.join(block_sizes, _BLOCKING_KEY),
            _BLOCKING_KEY,
        )
        return _with_features(candidates.select(*_LINK_KEY, "hints").distinct())


def _score_pairs(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    score = vector_to_array(F.col("probability"))[1] * F.col("credit")
    return model.transform(pairs).select(
        *_LINK_KEY, F.round(score, _DECIMALS).alias("score")
    )


def _overlap_credit(overlap: Column) -> Column:
    return F.least(overlap / _FULL_CREDIT_SHARE, F.lit(1.0))


def _words(normalized_name: Column) -> Column:
    return F.array_union(words(normalized_name), F.lit([""]))


def _word_blocking_tokens(word: Column) -> Column:
    """Return the word's character 4-grams and the word itself."""
    ngrams = F.transform(
        char_ngrams(word, 4), lambda ngram: F.concat(F.lit("~"), ngram)
    )
    return F.array_append(ngrams, word)


def _name_blocking_tokens(normalized_name: Column) -> Column:
    return F.array_distinct(
        F.flatten(F.transform(_words(normalized_name), _word_blocking_tokens))
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    odds_name = F.col("odds_team_name")
    team_name = F.col("team_name")

    def trigrams(name_col: str) -> Column:
        return char_ngrams(F.concat(F.lit(" "), name_col, F.lit(" ")), 3)

    def add_prefix(prefix: Column, word_array: Column) -> Column:
        return F.transform(word_array, lambda word: F.concat_ws(">", prefix, word))

    normalized_names = evaluate_once(
        odds=normalize_team_name(odds_name), team=normalize_team_name(team_name)
    )
    token_cols = evaluate_once(
        odds_words=words("odds"),
        team_words=words("team"),
        odds_grams=trigrams("odds"),
        team_grams=trigrams("team"),
        team_hints=_name_blocking_tokens(F.col("team")),
    )
    similarities = [
        jaccard("odds_grams", "team_grams"),
        jaccard("odds_words", "team_words"),
        odds_name == team_name,
        F.col("odds") == F.col("team"),
        (odds_name == F.upper(odds_name)) == (team_name == F.upper(team_name)),
    ]
    added = F.array_except("odds_words", "team_words")
    dropped = F.array_except("team_words", "odds_words")
    substitutions = F.flatten(
        F.transform(dropped, lambda word: add_prefix(word, added))
    )
    shared_tokens = F.filter(
        "hints", lambda token: F.array_contains("team_hints", token["hint"])
    )
    overlap = F.aggregate(shared_tokens["share"], F.lit(0.0), lambda acc, x: acc + x)
    tokenized = pairs.select("*", normalized_names).select("*", token_cols)
    return tokenized.select(
        *_LINK_KEY,
        _overlap_credit(overlap).alias("credit"),
        F.concat(
            add_prefix(F.lit("+"), added),
            add_prefix(F.lit("-"), dropped),
            substitutions,
        ).alias("edits"),
        *[
            value.cast("double").alias(name)
            for name, value in zip(_SIMILARITY_FEATURES, similarities)
        ],
    )
