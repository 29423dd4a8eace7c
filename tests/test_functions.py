import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from regilink.functions import formats, labels, similarity, sphere, text
from regilink.functions.kernels import jaro_winkler_matrix, jaro_winkler_scores
from tests import naive, samples

CASES = {
    text.upper_text: {
        "été": "ÉTÉ",
        "straße": "STRAẞE",
        "ﬁn ß é": "ﬁN ẞ É",
        "œÿ": "ŒŸ",
        None: None,
    },
    text.expand_street: {
        "Av Victoria": "AVENUE VICTORIA",
        "Bd St Denis": "BOULEVARD SAINT DENIS",
        "Rue Ernest Renan": "RUE ERNESAINT RENAN",
        "Place St-Jean": "PLACE ST-JEAN",
    },
    text.clean_name: {
        "Club de Tennis": "TENNIS",
        "Amis de la Nature": "AMIS   NATURE",
        "Pôle": "PÔ",
        "Laïque": "ÏQUE",
        "Fédération": "FÉDÉRATION",
        "Le Club": "",
        "club_1 delta": "CLUB_1 DELTA",
        "\u00a0 Judo\u2003": "JUDO",
        "\tJudo \n": "\tJUDO \n",
    },
    text.tokens: {
        "L'École": ["l", "ecole"],
        "E\u0301cole_2-b": ["ecole", "2", "b"],
        "Œuf Ø ß🎵й": ["œuf", "ø", "ß", "й"],
        "İSTANBUL": ["istanbul"],
        "?!": [],
        None: [],
    },
    text.significant_tokens: {
        "Fédération des Amis de Vrel": ["amis", "vrel"],
        "VREL-AMIS vrel": ["amis", "vrel"],
    },
    text.trigrams: {"ABABA": ["ABA", "BAB"], "🎵A B": ["🎵A ", "A B"], "AB": ["AB"]},
    text.departement: {"97400": "97", "7": "7", "": "", None: None},
    labels.coordinate_label: {
        "48.85837": "48.8584",
        "-2": "-2.0000",
        "2,3": "N/A",
        "1e1": "N/A",
        None: "N/A",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function_returns_expected_values(spark, function):
    input_df = spark.createDataFrame(
        [(value,) for value in CASES[function]], "value string"
    )
    assert (
        dict(input_df.select("value", function(col("value"))).collect())
        == CASES[function]
    )


def test_siret_format_is_strict(spark):
    valid_siret = samples.siret(1)
    inputs = [
        valid_siret,
        valid_siret + "\n",
        " " + valid_siret,
        valid_siret[1:],
        valid_siret[1:] + "A",
        "０" * 14,
    ]
    input_df = spark.createDataFrame([(value,) for value in inputs], "value string")
    assert input_df.filter(
        formats.matches_pattern(col("value"), formats.SIRET)
    ).collect() == [(valid_siret,)]


def test_distance_across_the_date_line(spark):
    west, east = (
        sphere.position(lit(0.0), lit(longitude)) for longitude in (179.5, -179.5)
    )
    distance_metres = sphere.great_circle_metres(sphere.squared_chord(west, east))
    assert spark.range(1).select(distance_metres).first()[0] == pytest.approx(
        111_194.93, abs=0.01
    )


@pytest.mark.parametrize(
    ("left", "right", "score"),
    [
        ("MARTHA", "MARHTA", 0.961111),
        ("DWAYNE", "DUANE", 0.84),
        ("DIXON", "DICKSONX", 0.813333),
        ("ÉCOLE", "ECOLE", 0.822222),
        ("THÉÂTRE", "THEATRE", 0.805291),
        ("ABCDE", "ABCDE" + "X" * 15, 0.85),
        ("", "", 0.0),
        (None, "A", 0.0),
    ],
)
def test_jaro_winkler_matches_known_scores(left, right, score):
    scores = jaro_winkler_scores(
        pa.array([left], pa.string()), pa.array([right], pa.string())
    )
    assert scores.to_pylist() == [pytest.approx(score, abs=1e-6)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text("AB É\0🎵", max_size=40)] * 2), max_size=12),
    st.integers(0, 2),
)
def test_batch_scores_match_reference_implementation_exactly(pairs, offset):
    left, right = (
        pa.array([pair[side] for pair in pairs], pa.string())[offset:]
        for side in (0, 1)
    )
    expected = [naive.jaro_winkler(*pair) for pair in pairs[offset:]]
    assert jaro_winkler_scores(left, right).to_pylist() == expected


def test_jaro_winkler_never_exceeds_upper_bound(spark):
    rng = random.Random(0)
    names = [name for name in samples.NAMES if name is not None]
    names += [
        "".join(rng.choices("ABO_?1 É\0🎵", k=rng.randrange(14))) for _ in range(150)
    ]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in names for b in names], "a string, b string"
    )
    signatures_df = similarity.with_signature(
        similarity.with_signature(pairs_df, "a", "left"), "b", "right"
    )
    score = similarity.jaro_winkler(col("a"), col("b"))
    assert (
        signatures_df.filter(score <= similarity.similarity_upper_bound()).count()
        == len(names) ** 2
    )


@pytest.mark.parametrize("letters", ["AB", "ABCDE É\0"])
def test_jaro_winkler_matrix_matches_pairwise_scores(letters):
    rng = random.Random(0)
    left, right = (
        ["".join(rng.choices(letters, k=n)) for n in range(70)] for _ in range(2)
    )
    right += left[::4]
    pairs = [(a, b) for a in left for b in right]
    expected = jaro_winkler_scores(*map(pa.array, zip(*pairs))).to_pylist()
    assert (
        jaro_winkler_matrix(pa.array(left), pa.array(right)).ravel().tolist()
        == expected
    )
