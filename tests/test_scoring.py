import pickle

import pytest
from pyspark.sql import functions as F

from tests.build import make_df, make_message
from tests.compare import assert_rows_equal
from tillstream.operators import scoring
from tillstream.operators.messages import parse_events
from tillstream.operators.scoring import ThresholdModel, compare_models


def make_events(spark, payloads):
    return parse_events(
        make_df(
            spark,
            "topic_messages",
            [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        )
    )


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize(
    ("model", "expected"),
    [
        (ThresholdModel(), [1, 0, 1, 0, 1, 0, 0]),
        (ThresholdModel(exclude_keys=("ts",)), [0, 0, 1, 0, 1, 0, 0]),
        (ThresholdModel(-1.0), [1, 1, 1, 0, 1, 1, 0]),
    ],
)
def test_threshold_model(spark, model, expected):
    payloads = [
        {"a": "0.5", "ts": 1700},
        {"a": "1"},
        {"a": "1_000"},
        {"a": "5", "b": "nan"},
        {"a": "inf"},
        {},
        "oops",
    ]
    assert_rows_equal(
        model(make_events(spark, payloads)).select("offset", "prediction"),
        enumerate(expected),
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("{}", ThresholdModel(1.0)),
        (
            '{"threshold": 0,\n "exclude_keys": ["ts", null]}',
            ThresholdModel(0.0, ("ts",)),
        ),
    ],
)
def test_loads_model_from_json(spark, tmp_path, text, expected):
    (tmp_path / "model.json").write_text(text)
    assert ThresholdModel.load(spark, str(tmp_path / "model.json")) == expected


def test_pickle_loader_accepts_plain_data_and_rejects_code(spark, tmp_path):
    path = tmp_path / "model.pkl"
    path.write_bytes(pickle.dumps({"threshold": 2.5, "note": "unused"}))
    assert ThresholdModel.load(spark, str(path)) == ThresholdModel(2.5)

    path.write_bytes(pickle.dumps({"threshold": print}))
    with pytest.raises(ValueError, match="plain data only"):
        ThresholdModel.load(spark, str(path))


def test_compares_models_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(scoring, "_MODELS_PER_PASS", 2)
    events = make_events(
        spark,
        [
            {"session_id": "1", "x": 1},
            {"session_id": "01", "x": 2},
            {"session_id": "", "x": 3},
        ],
    )
    models = make_df(
        spark,
        "score_models",
        [(f"above {n}", float(n), ["session_id"]) for n in range(3)],
    )
    transactions = make_df(spark, "session_id bigint", [(1,), (1,), (None,)])
    expected = [
        ("above 0", 3, 1, 1, 0, 0),
        ("above 1", 2, 0, 1, 1, 0),
        ("above 2", 1, 0, 0, 1, 1),
    ]
    assert_rows_equal(compare_models(events, models, transactions), expected)
    assert_rows_equal(
        compare_models(events, models.filter(F.lit(False)), transactions), []
    )
