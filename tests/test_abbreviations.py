from __future__ import annotations

import math

import pytest

from sqlcheck import assert_matches_sql
from verst.operators.abbreviations import learn_abbreviations
from verst.operators.text import ABBREVIATIONS
from verst.plans import text as jobs
from verst.plans.text_sql import LEARN_ABBREVIATIONS_SQL


def test_planted_abbreviations_are_found(spark):
    texts = ["The tree stands near the old town ul. Lenina and the river runs on. It was approx. ten miles."] * 20
    texts += ["См. рис. 3 и табл. 4 на стр. пять, там всё есть и всё ясно. Река течёт.", None, "", "... 12. ."] * 20
    found = {r.word: r for r in learn_abbreviations(spark.createDataFrame([(t,) for t in texts], "body string")).collect()}
    assert {"ul", "рис", "стр"} <= found.keys()
    assert not {"ul", "рис", "стр"} & set(ABBREVIATIONS)
    assert not {"the", "на", "river", "there"} & found.keys()


def test_score_by_hand(spark):
    """Three of sixty words are dotted, all of them the same one."""
    text = "Г. " * 3 + "слово " * 57
    (row,) = learn_abbreviations(spark.createDataFrame([(text,)], "body string")).collect()
    assert (row.word, row.n, row.n_dot) == ("г", 3, 3)
    assert row.score == pytest.approx(6 * math.log(0.99 / 0.05) / math.e) == pytest.approx(6.59, abs=0.005)


def test_only_dotted_words_and_no_words(spark):
    only = learn_abbreviations(spark.createDataFrame([("e.g. e.g.",)], "body string")).collect()
    assert only == []  # all words are dotted, so a full stop says nothing
    assert learn_abbreviations(spark.createDataFrame([], "body string")).collect() == []


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.1"])
def test_abbreviations_match_sql(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    assert_matches_sql(jobs.learn_abbreviations(spark, root), root, LEARN_ABBREVIATIONS_SQL)
