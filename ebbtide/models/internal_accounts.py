"""A name-based classifier for internal accounts, trained on accounts labelled by staff.

The name rule has false positives such as "Contests Inc" and false negatives such as "QA sandbox". The model
takes the rule's result as a feature and learns which words override it.

Every word in a training name gets a weight. The most frequent words are fitted jointly by logistic regression.
The rare words, whose number grows with the accounts, correct the residuals; their weights are stored in a table.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.billing import Billing
from ebbtide.functions.names import contains_any, contains_word, normalize_name
from ebbtide.models.training import fit_classifier, load_model, with_probability
from ebbtide.periods import to_utc
from ebbtide.session import materialize
from ebbtide.sources.tables import Warehouse

MODEL_NAME = "internal_account_model"
COMMON_WORDS_TABLE = "common_words"
RARE_WORDS_TABLE = "rare_words"
SCORES_TABLE = "internal_account_scores"
REVIEW_LIST_TABLE = "internal_account_review_list"

# Each iteration sends this many coefficients to every task and back, so it must not grow with the data.
NUM_REGRESSION_FEATURES = 2048
# Weak regularisation, since a single predictive word must be able to determine the class.
L2_PENALTY = 0.5
# Additive smoothing for rare word counts, which limits the influence of a single account.
PRIOR_COUNT = 0.5
# Cap on the argument of exp() to avoid overflowing a double.
MAX_EXPONENT = 700.0


def classify_accounts(
    billing: Billing, target: Warehouse, holdout_from: datetime
) -> DataFrame:
    """Train and save the model, and score every account with it.

    Labelled accounts created at or after `holdout_from` are held out for evaluation.
    Unlabelled accounts where the model and rule disagree are written to `REVIEW_LIST_TABLE` for staff review.
    """
    accounts = materialize(_build_account_features(billing, holdout_from))
    _train_and_save(
        accounts.filter(F.col("role") == "train").select(
            "words", F.col("is_internal").alias("label")
        ),
        target,
    )
    scored = target.table(SCORES_TABLE).replace(
        _with_score(accounts, target)
        .select("account_id", "company_name", "role", "name_rule", "score")
        .withColumn("predicted_internal", F.col("score") >= 0.5)
    )
    needs_review = (F.col("role") == "unreviewed") & (
        F.col("predicted_internal") != F.col("name_rule")
    )
    target.table(REVIEW_LIST_TABLE).replace(scored.filter(needs_review).drop("role"))
    return scored.drop("company_name")


def _train_and_save(examples: DataFrame, target: Warehouse) -> None:
    """Train the model and save its regression, vocabulary and rare word weights as one version of `MODEL_NAME`."""
    word_counts = (
        examples.select(_explode_words())
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
    )
    with target.new_edition(MODEL_NAME) as version:
        common_words = materialize(
            word_counts.limit(NUM_REGRESSION_FEATURES).select("word")
        )
        _fit_regression(
            examples, sorted(row.word for row in common_words.collect())
        ).save(version.folder)
        # Reload the model: a freshly fitted one references the Spark session, which cannot always be serialized to tasks.
        regression = PipelineModel.load(version.folder)
        occurrences = with_probability(regression, examples, "chance").select(
            _explode_words(), "label", "chance"
        )
        version.replace_all(
            {
                COMMON_WORDS_TABLE: common_words,
                RARE_WORDS_TABLE: _compute_residual_weights(
                    _exclude_common_words(common_words, occurrences)
                ),
            }
        )


def _fit_regression(examples: DataFrame, vocabulary: list[str]) -> PipelineModel:
    """Fit on all `examples`, collapsing those that differ only in out-of-vocabulary words into one weighted row."""
    # Spark rejects an empty vocabulary, which occurs when there are no labelled examples.
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary or [""], "words", "features", binary=True
    )
    grouped = vectorizer.transform(examples).groupBy("features", "label")
    weighted_examples = grouped.agg(
        F.first("words").alias("words"), F.count("*").alias("copies")
    ).drop("features")
    return fit_classifier(weighted_examples, vectorizer, L2_PENALTY, "copies")


def _compute_residual_weights(occurrences: DataFrame) -> DataFrame:
    """Compute each word's `weight` as the observed log odds minus the log odds predicted by the regression."""

    def log_odds(internal_count: Column) -> Column:
        return F.log(
            (internal_count + PRIOR_COUNT)
            / (F.count("*") - internal_count + PRIOR_COUNT)
        )

    return occurrences.groupBy("word").agg(
        (log_odds(F.count_if("label")) - log_odds(F.sum("chance"))).alias("weight")
    )


def _with_score(accounts: DataFrame, target: Warehouse) -> DataFrame:
    """Add `score`: the saved regression's probability, with its log odds adjusted by the name's rare word weights."""
    version = target.edition(MODEL_NAME)
    keyed_accounts = accounts.withColumn("name_key", F.xxhash64("words"))
    common_words = version.table(COMMON_WORDS_TABLE).read(
        StructType.fromDDL("word string")
    )
    logit_shifts = (
        _exclude_common_words(
            common_words, keyed_accounts.select("name_key", _explode_words())
        )
        .join(
            version.table(RARE_WORDS_TABLE).read(
                StructType.fromDDL("word string, weight double")
            ),
            "word",
        )
        .distinct()
        .groupBy("name_key")
        .agg(F.sum("weight").alias("shift"))
    )
    probability = F.col("chance")
    clipped_shift = F.greatest(
        F.lit(-MAX_EXPONENT), F.least(F.zeroifnull("shift"), F.lit(MAX_EXPONENT))
    )
    scored = with_probability(
        load_model(target, MODEL_NAME), keyed_accounts, "chance"
    ).join(logit_shifts, "name_key", "left")
    return scored.withColumn(
        "score", probability / (probability + (1 - probability) * F.exp(-clipped_shift))
    )


def _explode_words() -> Column:
    return F.explode("words").alias("word")


def _exclude_common_words(common_words: DataFrame, occurrences: DataFrame) -> DataFrame:
    # The broadcast side has at most `NUM_REGRESSION_FEATURES` rows.
    return occurrences.join(F.broadcast(common_words), "word", "left_anti")


def _build_account_features(billing: Billing, holdout_from: datetime) -> DataFrame:
    """Return each account with its dataset split (`role`), its `name_rule` result and its distinct `words`."""
    name_parts = billing.rules.internal_name_parts
    name_rule = contains_any("company_name", name_parts)
    is_word_match = contains_word("company_name", name_parts)
    rule_token = (
        F.when(is_word_match, "<word>")
        .when(name_rule, "<inside word>")
        .otherwise("<no match>")
    )
    role = (
        F.when(F.col("is_internal").isNull(), "unreviewed")
        .when(F.col("created_at") >= to_utc(holdout_from), "holdout")
        .otherwise("train")
    )
    words = F.array_append(F.split(normalize_name("company_name"), " "), rule_token)
    features_df = billing.accounts.withColumns(
        {"role": role, "name_rule": name_rule, "words": F.array_distinct(words)}
    )
    return features_df.select(
        "account_id", "company_name", "is_internal", "role", "name_rule", "words"
    )
