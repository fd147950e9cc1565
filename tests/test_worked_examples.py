"""End-to-end job tests on a small dataset with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial
from math import exp, log, sqrt

import pytest

from revisit.plans.catalog import JOBS
from tests.support import collect_sorted_rows, write_tables


def sigmoid(margin):
    return 1 / (1 + exp(-margin))


def make_stump(feature, threshold, left_value, right_value):
    split = {"feature": feature, "threshold": threshold, "below": 1, "not_below": 2}
    return [split, {"leaf": left_value}, {"leaf": right_value}]


def roughly(row):
    return tuple(
        pytest.approx(value) if isinstance(value, int | float) else value
        for value in row
    )


def pad_history(*values):
    return [*values, *[0] * (500 - len(values))]


LOG = [
    (1, 1, 100, 7, 10, 5, "0511", 0),
    (2, 1, 100, 7, 10, 5, "0511", 0),
    (3, 1, 101, 8, 10, None, "0601", 2),
    (4, 1, 102, 7, 20, 6, "520", 2),
    (5, 1, 100, 7, 10, 5, "0512", 2),
    (6, 2, 103, 9, 10, 5, "junk", None),
    (7, 2, 103, 9, 10, 5, "0610", 2),
]
FEED_ROWS = [(8, 1, 104, 7, 30, 5, "0611", 2), (9, 3, 99, 7, 10, None, "0611", 0)]
TRAIN = [
    (2, 1, 10, 1),
    (4, 2, 10, 0),
    (6, 1, 20, 0),
    (8, 3, 10, 1),
    (10, 1, 10, 1),
    (12, 2, 20, 0),
]
TEST = [(1, 1, 10), (2, 2, 10), (3, 1, 20), (4, 1, 10)]
HEADER = "\ufeffuser_id,age_range,gender,time_stamp,note,blank"
UPLOAD = [HEADER, "1,4.0,0,0511,x,", '"2",1,,0512,7,\r', "3,,1,,,", "cut"]
TABLES = {
    "user_log": LOG,
    "log_feed": [
        (*row, None, datetime(2025, 6, 20 - row[0]))
        for row in [LOG[-1], *FEED_ROWS, *FEED_ROWS]
    ],
    "user_info": [(1, 3, 0), (3, None, 1)],
    "train_pairs": TRAIN,
    "test_pairs": [(*pair, None) for pair in TEST],
    "aux_labels": [
        (1, 1, 10, None, None, -1, "100:7::0511:2##x:7:5:0511:0"),
        (2, 2, 30, None, None, -1, None),
        (3, 2, 10, None, None, None, ""),
    ],
    "csv_lines": [
        (line_no, "user_info/a.csv", line) for line_no, line in enumerate(UPLOAD)
    ],
    "item_samples": [
        (1, 1, None, 5, 6, 1.0, [1, 2, 3, 4, 9], [1, 1, 1, 1, 1], 1),
        (2, 2, 0, 0, 6, 0.5, None, None, 0),
        (3, 3, 1, 5, 6, 0.5, [1, None], [1, 2], 1),
        (4, -4, 1, 5, 6, None, [], [], 0),
        (5, 5, 1, 5, 6, 0.25, [1], [1, 2], 0),
    ],
    "tree_model": [
        (1, make_stump("u1", 3, -1, 1)),
        (2, make_stump("merchant_id", 15, 0.5, -0.5)),
    ],
    # A history entry's attention weight is 3.5 if both it and the candidate have merchant 10, and 0.5 otherwise.
    "merchant_vectors": [(10, [2])],
    "network_layers": [
        ("action_embedding", [[0], [1], [2], [3], [4]], [0]),
        ("att_hidden", [[0]] * 6 + [[1], [0]], [-1]),
        ("att_out", [[1]], [0.5]),
        ("dense_1", [[1], [-1], [0], [1]], [0]),
        ("dense_2", [[0.1]], [0]),
        ("dense_out", [[1]], [-1]),
    ],
}


def expected_for_test_pairs(values_by_pair):
    return [(*row, *values_by_pair[row[1:]]) for row in TEST]


def expected_for_all_pairs(values_by_pair):
    rows_by_origin = {"test": TEST, "train": TRAIN}
    return [
        (origin, *row[:3], *values_by_pair[row[1:3]])
        for origin, rows in rows_by_origin.items()
        for row in rows
    ]


ONE_PURCHASE = (1, 1, 1, 0, 0, 1, 0)
EXPECTED = {
    "split_tail": [
        (*row, row_index, "train" if row_index < 4 else "valid")
        for row_index, row in enumerate(TRAIN)
    ],
    "roc_auc": [(2, 2, 1, 3.5 / 4)],
    "log_loss": [(4, 1, 1, (1e-7 + 2 * log(2) + log(4 / 3)) / 4, log(2))],
    "threshold_report": [
        (1, 1.0, 1, 0, 1, 2, 1, 0.5, 0),
        (2, 0.5, 2, 1, 0, 1, 2 / 3, 1, 0.5),
        (3, 0.25, 2, 2, 0, 0, 0.5, 1, 1),
    ],
    "merchant_features": [
        (10, 6, 2, 3, 3, 2, 2, 0, 3, 0, 1, 1.5),
        (20, 1, 1, 1, 1, 1, 0, 0, 1, 0, 0, 0),
        (30, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0),
    ],
    "catalog_features": [
        ("brand", 0, *ONE_PURCHASE, 0),
        ("brand", 5, 5, 2, 1, 2, 0, 2, 0, 1),
        ("brand", 6, *ONE_PURCHASE, 0),
        ("category", 7, 4, 1, 2, 2, 0, 2, 0, 1),
        ("category", 8, *ONE_PURCHASE, 0),
        ("category", 9, 2, 1, 1, 0, 0, 1, 0, 0),
        ("item", 100, 3, 1, 1, 2, 0, 1, 0, 0.5),
        ("item", 101, *ONE_PURCHASE, 0),
        ("item", 102, *ONE_PURCHASE, 0),
        ("item", 103, 2, 1, 1, 0, 0, 1, 0, 0),
    ],
    "user_category_features": [
        (1, 7, 4, 2, 2, 2, 0, 2, 0, 0.8, 1),
        (1, 8, *ONE_PURCHASE, 0.2, 2),
        (2, 9, 2, 1, 1, 0, 0, 1, 0, 1, 1),
    ],
    "pair_calendar_spans": [
        (1, 10, date(2025, 5, 11), date(2025, 6, 1), 21, 9, 3, 2),
        (1, 20, date(2025, 5, 20), date(2025, 5, 20), 0, 21, 1, 1),
        (2, 10, date(2025, 6, 10), date(2025, 6, 10), 0, 0, 1, 1),
    ],
    "candidate_affinity": expected_for_all_pairs(
        {
            (1, 10): (4 / 5, 4 / 6, 1, 2 / 3, 2 / 3),
            (1, 20): (1 / 5, 1, 2, 1 / 2, 1 / 3),
            (2, 10): (1, 2 / 6, 1, 1 / 3, 1 / 2),
            (2, 20): (0, 0, None, 0, 0),
            (3, 10): (0, 0, None, 0, 0),
        }
    ),
    "packed_activity_unpack": [
        (1, 1, 1, 10, True, 100, 7, None, "0511", 2),
        (1, 2, 1, 10, False, *[None] * 5),
        (1, 3, 1, 10, False, *[None] * 5),
    ],
    "csv_type_inference": [
        ("user_info/a.csv", 1, "user_id", "integer", 3, 0),
        ("user_info/a.csv", 2, "age_range", "float", 2, 1),
        ("user_info/a.csv", 3, "gender", "integer", 2, 1),
        ("user_info/a.csv", 4, "time_stamp", "text", 2, 1),
        ("user_info/a.csv", 5, "note", "text", 2, 1),
        ("user_info/a.csv", 6, "blank", "empty", 0, 3),
    ],
    "feature_summary": [
        ("test", "u1", 4, 0, 2, 5, 17 / 4, sqrt(27) / 4, None),
        ("train", "u1", 6, 1, 0, 5, 19 / 6, sqrt(137) / 6, 1 / sqrt(137)),
    ],
    "label_rates_by_profile": [
        ("0", "1", 1, 1, 1, 1),
        ("0", "2", 2, 1, 0, 0),
        ("0", "all", 3, 2, 1, 1 / 3),
        ("3", "0", 3, 1, 2, 2 / 3),
        ("3", "all", 3, 1, 2, 2 / 3),
        ("all", "0", 3, 1, 2, 2 / 3),
        ("all", "1", 1, 1, 1, 1),
        ("all", "2", 2, 1, 0, 0),
        ("all", "all", 6, 3, 3, 0.5),
    ],
    "merchant_audience": [
        (10, 0, 2, 2, 1, 1, 0.5),
        (10, 3, 0, 4, 1, 1, 0.5),
        (20, 3, 0, 1, 1, 1, 1),
    ],
    "merchant_return_rates": [(10, 2, 2, 1, 1, 0.5), (20, 1, 1, 0, 1, 0)],
    "merchant_monthly_pivot": [
        (10, 0, 1, None, None, None, None, 1, None),
        (10, 5, 3, 2, None, 1, None, None, 3),
        (10, 6, 2, None, None, 2, None, None, -1),
        (20, 5, 1, None, None, 1, None, None, 1),
    ],
    "embedding_lookup": [
        (1, 1, 10, True, [2, 1]),
        (1, 2, 10, True, [2, 1]),
        (1, 3, 10, True, [2, 3]),
        (1, 4, 20, False, [0, 3]),
        (1, 5, 10, True, [2, 3]),
        (2, 1, 10, True, [2, 0]),
        (2, 2, 10, True, [2, 3]),
    ],
    "attention_pool": expected_for_all_pairs(
        {
            (1, 10): (5, 28, 29.5),
            (1, 20): (5, 4, 5.5),
            (2, 10): (2, 14, 10.5),
            (2, 20): (2, 2, 1.5),
            (3, 10): (0, 0, 0),
        }
    ),
    "saved_attention_scores": expected_for_test_pairs(
        {
            (1, 10): [sigmoid(-0.85)],
            (1, 20): [sigmoid(-0.85)],
            (2, 10): [sigmoid(-0.35)],
        }
    ),
    "saved_tree_submission": expected_for_test_pairs(
        {
            (1, 10): (1.5, sigmoid(1.5)),
            (1, 20): (0.5, sigmoid(0.5)),
            (2, 10): (-0.5, sigmoid(-0.5)),
        }
    ),
    "saved_tree_auc_curve": [
        (1, "train", 4, 2, 2 / 4),
        (1, "valid", 2, 1, 1),
        (2, "train", 4, 2, 2.5 / 4),
        (2, "valid", 2, 1, 1),
    ],
    "saved_tree_early_stop": expected_for_test_pairs(
        {
            (1, 10): (1, 2, sigmoid(1)),
            (1, 20): (1, 2, sigmoid(1)),
            (2, 10): (1, 2, sigmoid(-1)),
        }
    ),
    "saved_tree_contributions": [
        (2, 1, 2, 10, "u1", -1),
        (2, 2, 2, 10, "merchant_id", 0.5 - 1 / 6),
        (3, 1, 1, 20, "u1", 1),
        (3, 2, 1, 20, "merchant_id", -0.5 - 1 / 6),
    ],
    "auc_by_merchant": [
        (10, 4, 3, (sigmoid(1.5) + sigmoid(-0.5)) / 2, 2.5 / 3),
        (20, 2, 0, (sigmoid(0.5) + sigmoid(-1.5)) / 2, None),
    ],
    "score_deciles": [
        (1, 1, 1, sigmoid(1.5), 1, 2, 1 / 3),
        (2, 1, 1, sigmoid(1.5), 1, 2, 2 / 3),
        (4, 1, 0, sigmoid(0.5), 0, 0, 2 / 3),
        (6, 1, 0, sigmoid(-0.5), 0, 0, 2 / 3),
        (7, 1, 1, sigmoid(-0.5), 1, 2, 1),
        (9, 1, 0, sigmoid(-1.5), 0, 0, 1),
    ],
    "top_candidates_per_merchant": [
        (10, 1, 1, sigmoid(1.5), 2),
        (10, 2, 2, sigmoid(-0.5), 2),
        (20, 1, 1, sigmoid(0.5), 1),
    ],
    "recent_item_histories": [
        (
            1,
            5,
            date(2025, 6, 1),
            pad_history(100, 100, 100, 102, 101),
            pad_history(7, 7, 7, 7, 8),
        ),
        (2, 1, date(2025, 6, 10), pad_history(103), pad_history(9)),
    ],
    "history_coverage": [(3, 2, 1, 2, 1 / 6, 2), (50, 2, 0, 0, 0.93, 0)],
    "feature_spec": [
        ("action_type", "sparse", 1, 5, 4, "action_type", None, True),
        ("hist_action_type", "sequence", None, 5, 4, "action_type", 500, False),
        ("hist_merchant_id", "sequence", None, 3, 4, "merchant_code", 500, False),
        ("merchant_code", "sparse", 2, 3, 4, "merchant_code", None, True),
        ("u1", "dense", 3, None, None, None, None, False),
        ("user_code", "sparse", 2, 2, 4, "user_code", None, False),
    ],
    "model_inputs": [
        (1, 1, [1, 2, 5, 6], [1.0], [1, 2, 3, 4], [1, 1, 1, 1], 4, None),
        (2, 0, [2, 0, 0, 6], [0.5], [0, 0, 0, 0], [0, 0, 0, 0], 0, "masked_candidate"),
        (3, 1, [3, 1, 5, 6], [0.5], [1, 0, 0, 0], [1, 2, 0, 0], 1, "mask_mismatch"),
        (4, 0, [-4, 1, 5, 6], [0.0], [0, 0, 0, 0], [0, 0, 0, 0], 0, "negative_code"),
        (5, 0, [5, 1, 5, 6], [0.25], [1, 0, 0, 0], [1, 2, 0, 0], 1, "length_mismatch"),
    ],
    "log_merge": [(*row, row in FEED_ROWS) for row in LOG + FEED_ROWS],
    "profile_upsert": [
        (1, 4, 0, "updated"),
        (2, 1, None, "inserted"),
        (3, None, 1, "unchanged"),
    ],
    "merchant_features_refresh": [
        (10, 7, 3, 4, 3, 2, 3, 0, 3, 0, 1, 1),
        (20, 1, 1, 1, 1, 1, 0, 0, 1, 0, 0, 0),
        (30, 1, 1, 1, 1, 1, 0, 0, 1, 0, 0, 1),
    ],
    "vocabulary_extend": [
        ("item", 99, 5, True),
        ("item", 104, 4, True),
        ("merchant", 30, 3, True),
        ("user", 3, 2, True),
    ],
}
# For jobs with large outputs, the expected results cover only the rows matching these filters.
ROW_FILTERS = {
    "feature_summary": "feature = 'u1'",
    "feature_spec": "kind != 'dense' OR feature = 'u1'",
    "saved_tree_contributions": "row_id IN (2, 3)",
    "vocabulary_extend": "is_new",
}


def test_jobs_match_hand_computed_results(spark, tmp_path, subtests):
    input_dir = write_tables(tmp_path, **TABLES)
    jobs = {
        **JOBS,
        "history_coverage": partial(JOBS["history_coverage"], lengths=[3, 50]),
    }

    def run_job(job_name):
        return collect_sorted_rows(
            jobs[job_name](spark, input_dir).filter(ROW_FILTERS.get(job_name, "true"))
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {job_name: pool.submit(run_job, job_name) for job_name in EXPECTED}
        for job_name, expected in EXPECTED.items():
            with subtests.test(job_name):
                assert futures[job_name].result() == list(map(roughly, expected))
