"""Record-level classifiers that predict association flags and association themes."""

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    least,
    lit,
    size,
    struct,
    transform,
)

from regilink.functions.text import tokens
from regilink.learning.models import fit_and_reload, is_held_out, learn_probability
from regilink.operators.normalize import normalize_establishments, require_columns
from regilink.sources.scratch import materialize

# Tokens are hashed to a fixed number of features so that model size does not grow with the data.
MAX_FEATURES = 2**16

# Most hashed features never occur in a given theme, so themes are classified with Complement Naive
# Bayes (Rennie et al., 2003), and unseen features get only this fractional pseudocount.
_SMOOTHING = 0.4

# Position of the last SIREN digit. Splitting on it keeps a legal unit within one train/test split.
_LEGAL_UNIT_DIGIT = 9


def _prefixed_feature(prefix: str, value: Column) -> Column:
    return concat_ws("=", lit(prefix), value)


def predict_association_flags(
    sirene: DataFrame, links: DataFrame, model_path: str
) -> DataFrame:
    """Predict the ``probability`` that each named SIRET is linked, from its name and activity.

    A high probability for a SIRET that is not ``linked`` suggests an association the rules missed.
    """
    activity_column = "activiteprincipaleetablissement"
    named_establishments = require_columns(
        normalize_establishments(sirene, keep=[activity_column]), ["enseigne"]
    )
    name_tokens = tokens(col("row.enseigne"))
    terms = concat(
        name_tokens,
        array(
            _prefixed_feature("activity", col(f"row.{activity_column}")),
            _prefixed_feature("words", least(size(name_tokens), lit(6))),
        ),
    )
    examples = materialize(
        named_establishments.groupBy("siret")
        .agg(F.max(struct("enseigne", activity_column)).alias("row"))
        .join(
            links.select("siret", lit(True).alias("linked")).distinct(), "siret", "left"
        )
        .select(
            "siret",
            col("linked").isNotNull().alias("linked"),
            is_held_out(col("siret"), _LEGAL_UNIT_DIGIT).alias("held_out"),
            terms.alias("terms"),
        ),
        "examples",
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=MAX_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=0.0003, standardization=False, maxIter=30),
    ]
    train_df = examples.filter(~col("held_out"))
    return learn_probability(stages, train_df, "linked", examples, model_path).drop(
        "terms"
    )


def association_themes(rna: DataFrame, model_path: str) -> DataFrame:
    """Return each association's theme ``label``, if any, and the theme ``predicted`` from text."""
    title_terms = transform(
        tokens(col("row.titre")), lambda token: _prefixed_feature("title", token)
    )
    terms = concat(title_terms, tokens(col("row.objet")), array(lit("any=text")))
    examples = materialize(
        require_columns(rna, ["id"])
        .groupBy("id")
        .agg(
            F.min("objet_social1").alias("label"),
            F.max(struct("objet", "titre")).alias("row"),
        )
        .select(
            "id",
            "label",
            is_held_out(col("id")).alias("held_out"),
            terms.alias("terms"),
        ),
        "examples",
    )
    output_columns = ["id", "label", "held_out"]
    train_df = examples.filter(col("label").isNotNull() & ~col("held_out"))
    train_count = train_df.count()
    if train_count == 0:
        return examples.select(
            *output_columns, lit(None).cast("string").alias("predicted")
        )

    stages = [
        StringIndexer(
            inputCol="label", outputCol="theme", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=MAX_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="theme", modelType="complement", smoothing=_SMOOTHING),
    ]
    model = fit_and_reload(stages, train_df, model_path)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels
    )
    inference_df = examples.withColumnRenamed("label", "known")
    predictions = label_decoder.transform(
        model.transform(inference_df)
    ).withColumnRenamed("known", "label")
    return predictions.select(*output_columns, "predicted")
