"""Unit tests for the Column expressions, using hand-computed expected values."""

import math
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from starcast.functions import hours, lists, text
from starcast.functions.missing import is_finite, is_present
from starcast.functions.ratings import vote_sign
from starcast.functions.significance import student_p_value
from starcast.functions.stemming import stem_word, stems
from tests.support import plain, porter

# Words and their stems under the published Porter2 rules, a few for each rule.
EXPECTED_STEMS = """
    loved:love loving:love tasty:tasti generously:generous waiter's:waiter by:by is:is 42s:42s cafés:café
    caresses:caress ponies:poni ties:tie cried:cri gas:gas gaps:gap kiwis:kiwi this:this bonus:bonus class:class
    feed:feed agreed:agre plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
    sized:size hopping:hop hoping:hope falling:fall hissing:hiss fizzed:fizz failing:fail filing:file aged:age
    cry:cri say:say happy:happi yearly:year enjoying:enjoy boyish:boyish skies:sky dying:die news:news only:onli
    innings:inning proceeds:proceed succeeded:succeed relational:relat conditional:condit rational:ration
    hesitancy:hesit digitizer:digit radically:radic differently:differ vilely:vile analogously:analog
    predication:predic operator:oper feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous
    formality:formal sensitivity:sensit sensibility:sensibl apology:apolog carelessly:careless happily:happili
    triplicate:triplic formative:format formalize:formal electricity:electr electrical:electr goodness:good
    revival:reviv allowance:allow inference:infer airliner:airlin adjustable:adjust defensible:defens
    irritant:irrit replacement:replac dependent:depend adoption:adopt opinion:opinion communism:communism
    activate:activ effective:effect probate:probat rate:rate cease:ceas controlled:control roll:roll
    general:general arsenal:arsenal consolingly:consol knackeries:knackeri knightly:knight conspiracy:conspiraci
"""


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a Column expression on each input and maps inputs to results."""

    def apply(expression, cases, data_type="string"):
        df = spark.createDataFrame([(case,) for case in cases], f"cell {data_type}")
        return dict(
            zip(
                cases,
                (row[0] for row in df.select(expression(F.col("cell"))).collect()),
            )
        )

    return apply


def test_reference_stemmer_returns_expected_stems():
    expected = dict(pair.split(":") for pair in EXPECTED_STEMS.split())
    assert {word: porter.stem(word) for word in expected} == expected


def test_stem_word_matches_reference_on_review_vocabulary(sample_root):
    texts = pd.read_parquet(
        sample_root / "sf0.1/review_train.parquet", columns=["text"]
    ).text.dropna()
    words = set(plain.tokens(" ".join(texts)))
    assert len(words) > 1000
    assert [word for word in words if stem_word(word) != porter.stem(word)] == []


def test_stem_word_matches_reference_on_root_suffix_combinations():
    roots = [
        "",
        *"a y b ay by ap yy hop box hopp toy fall real luxuri gener commun arsen analog adopt possess".split(),
    ]
    suffixes = [
        "",
        *"e l y at bl iz".split(),
        *porter.STEP_2,
        *porter.STEP_3,
        *porter.STEP_4,
    ]
    endings = [
        "",
        *"s 's s' us sses ies ied ed eed ing ly edly eedly ingly y e".split(),
    ]
    words = set(map("".join, product(roots, suffixes, endings)))
    assert [word for word in words if stem_word(word) != porter.stem(word)] == []


def test_missing_values(evaluate):
    numbers = {
        1.5: True,
        -0.0: True,
        None: False,
        math.nan: False,
        math.inf: False,
        -math.inf: False,
    }
    strings = {" ": True, "NA": True, "": False, None: False}
    assert evaluate(is_finite, numbers, "double") == numbers
    assert evaluate(is_present, strings) == strings


def test_vote_sign(evaluate):
    cases = {7: 1, 0: 0, -1: -1, None: 0}
    assert evaluate(vote_sign, cases, "int") == cases


def test_total_hours_by_clock_difference_and_elapsed_time(evaluate):
    cases = {
        "['Monday 9:0-17:0', 'Tuesday 9:0-17:30']": [16.5, 16.5],
        "['Friday 11:30-22:0']": [11.5, 10.5],
        "['Saturday 18:0-2:0']": [16, 8],
        "['Sunday 0:0-0:0']": [0, 24],
        "['Sunday 100:0-1:0', 'Monday 1:0-2:0', 'closed']": [1, 1],
    }

    def compute_totals(col):
        spans = hours.parse_opening_spans(col)
        return array(
            hours.total_hours(spans), hours.total_hours(spans, hours.elapsed_minutes)
        )

    assert evaluate(compute_totals, cases) == cases


def test_primary_category(evaluate):
    cases = {
        "['Pizza', 'Restaurants']": "Pizza",
        "['Restaurants', 'Mexican']": "Mexican",
        "['Food', 'Coffee & Tea']": "Coffee & Tea",
        "['Fast Food', 'Restaurants']": "Fast",
        "['Soul Food', 'Fast Food']": "Soul Fast Food",
        "['Restaurants']": "Restaurants",
        "[]": None,
        None: None,
    }
    assert evaluate(lists.primary_category, cases) == cases


def test_list_entries(evaluate):
    cases = {
        "['a', 'b c',, ' a ']": ["a", "b c", "a"],
        '["Kid\'s"]': ['"Kids"'],
        "[]": [],
        "": [],
        None: None,
    }
    assert evaluate(lists.list_entries, cases) == cases


def test_checkin_totals_with_and_without_offset(evaluate):
    cases = {
        "['Fri-0:2', 'Sat-13:1', 'Sun-9:5']": [5, 8],
        "['a:999999999', 'a:999999999', 'a:999999999']": [2999999994, 2999999997],
        "[]": [0, 0],
        "['Fri-0:2', 'Sat-13']": [None, None],
        "['Fri-0:2\n']": [None, None],
        "": [None, None],
    }

    def compute_totals(col):
        counts = lists.parse_checkin_counts(col)
        return array(lists.checkin_total(counts), lists.checkin_total(counts, offset=0))

    assert evaluate(compute_totals, cases) == cases


def test_elite_year_and_friend_counts_with_and_without_parsing(evaluate):
    elite = {"['2016', '2020']": [3, 2], "['None']": [0, 0]}
    friends = {"['None']": [1, 0], "['a', 'b']": [2, 2], "['a": [0.5, 1]}
    assert (
        evaluate(
            lambda col: array(
                lists.count_elite_years(col), lists.count_elite_years(col, True)
            ),
            elite,
        )
        == elite
    )
    assert (
        evaluate(
            lambda col: array(lists.count_friends(col), lists.count_friends(col, True)),
            friends,
        )
        == friends
    )


def test_clean_text_removes_newlines_by_default_and_is_idempotent(evaluate):
    cases = {
        "Don't go\nback!!": "Don t goback ",
        "a\t.\u00a0’b": "a\t \u00a0’b",
        "": "",
        None: None,
    }
    assert evaluate(text.clean_text, cases) == cases
    assert evaluate(lambda col: text.clean_text(text.clean_text(col)), cases) == cases
    assert evaluate(lambda col: text.clean_text(col, " "), ["go\r\nback"]) == {
        "go\r\nback": "go back"
    }


def test_words_and_tokens(evaluate):
    sample = "Don't CAFÉ 3.5 a_b it’s\nfine"
    assert evaluate(text.tokens, [sample, None]) == {
        sample: "don't café 3 5 a b it s fine".split(),
        None: [],
    }
    assert evaluate(text.words, [sample, None]) == {
        sample: "don t café 3 5 a b it sfine".split(),
        None: [],
    }


def test_long_token_is_not_split(evaluate):
    long_token = "ab'" * 100_000 + "c"
    assert evaluate(text.tokens, [long_token]) == {long_token: [long_token]}


def test_unigrams_and_bigrams(evaluate):
    cases = {"a b a": ["a", "b", "a", "a b", "b a"], "a": ["a"], "": []}
    assert (
        evaluate(lambda col: text.unigrams_and_bigrams(text.tokens(col)), cases)
        == cases
    )


def test_stem_word_follows_porter2_rules():
    expected = dict(pair.split(":") for pair in EXPECTED_STEMS.split())
    assert {word: stem_word(word) for word in expected} == expected


def test_stemming_preserves_order_and_supports_filtering(evaluate):
    unfiltered = {
        "Loved loving soups": ["love", "love", "soup"],
        "": [],
        "soups": ["soup"],
        None: [],
    }
    filtered = {"Loved soups, loving": ["love", "love"], "": [], "soups": []}
    assert evaluate(lambda col: stems(text.tokens(col)), unfiltered) == unfiltered
    assert (
        evaluate(lambda col: stems(text.tokens(col), keep=["love"]), filtered)
        == filtered
    )


@pytest.mark.parametrize("degrees", [1, 2, 7, 300, 60_000, 20_000_000])
def test_p_values_match_numerical_integration(degrees):
    for t in (0.0, 1e-4, 0.3, -1.0, 1.73, 1.75, 2.5, 5.0):
        assert student_p_value(t, degrees) == pytest.approx(
            plain.student_p_value(t, degrees), rel=1e-4
        )


@pytest.mark.parametrize("t", [1e-9, 0.3, 1.0, 1.96, 5.9])
def test_p_values_are_accurate_at_extreme_degrees_of_freedom(t):
    exact = {1: 2 / math.pi * math.atan(1 / t), 2: 1 - t / math.sqrt(2 + t * t)}
    # First-order correction to the normal approximation; the next term is below the tolerance.
    correction = (t**3 + t) / 2 * math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
    exact |= {
        degrees: math.erfc(t / math.sqrt(2)) + correction / degrees
        for degrees in (1e8, 1e12, 1e18)
    }
    assert {degrees: student_p_value(t, degrees) for degrees in exact} == pytest.approx(
        exact, rel=1e-10, abs=0
    )
    assert student_p_value(1e7 * t, 1) == pytest.approx(
        2 / math.pi * math.atan(1e-7 / t), rel=1e-10, abs=0
    )


def test_negligible_and_undefined_p_values():
    assert student_p_value(7.0, 5000) == student_p_value(1e200, 3) == 0
    assert math.isnan(student_p_value(math.nan, 5))
    assert math.isnan(student_p_value(1.0, 0))
