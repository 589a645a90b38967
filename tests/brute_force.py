"""Brute-force reference implementations to test the library against."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np


def pairwise_auc(scores, labels) -> float | None:
    """Compute ROC AUC by comparing every defaulter with every non-defaulter."""
    scored_pairs = [
        (score, label) for score, label in zip(scores, labels) if score is not None
    ]
    positives = np.array([score for score, label in scored_pairs if label == 1])[
        :, None
    ]
    negatives = np.array([score for score, label in scored_pairs if label == 0])
    if not positives.size or not negatives.size:
        return None
    return float(((positives > negatives) + 0.5 * (positives == negatives)).mean())


def get_risk_tier(score: float) -> str:
    return ("LOW", "MEDIUM", "HIGH", "CRITICAL")[
        sum(score >= threshold for threshold in (0.2, 0.4, 0.6))
    ]


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def to_feature_arrays(applicants: list[dict], features) -> dict[str, np.ndarray]:
    return {
        name: np.array([row[name] for row in applicants], dtype=float)
        for name in features
    }


def compute_tree_expectation(
    nodes: list[dict], columns: dict, known_features, node_index: int = 0
):
    """Return a tree's expected output per applicant given ``known_features``, averaging other splits by cover."""
    node = nodes[node_index]
    if node["feature"] is None:
        return node["leaf_value"]
    child_values = {
        child: compute_tree_expectation(nodes, columns, known_features, child)
        for child in (node["if_less"], node["if_not_less"])
    }
    if node["feature"] not in known_features:
        covers = {child: nodes[child]["cover"] for child in child_values}
        return sum(
            value * covers[child] for child, value in child_values.items()
        ) / sum(covers.values())
    feature_values = columns[node["feature"]]
    non_null_output = np.where(
        feature_values < node["threshold"],
        child_values[node["if_less"]],
        child_values[node["if_not_less"]],
    )
    return np.where(
        np.isnan(feature_values), child_values[node["if_null"]], non_null_output
    )


def margins(trees: list[list[dict]], columns: dict) -> np.ndarray:
    initial_margins = np.zeros(len(next(iter(columns.values()))))
    return sum(
        (compute_tree_expectation(nodes, columns, columns) for nodes in trees),
        initial_margins,
    )


def base_value(trees: list[list[dict]]) -> float:
    return sum(compute_tree_expectation(nodes, {}, ()) for nodes in trees)


def compute_shapley_values(
    trees: list[list[dict]], columns: dict
) -> dict[str, np.ndarray]:
    """Compute exact Shapley values from each feature's marginal contribution to every coalition.

    Each tree is decomposed into a sum of single-leaf trees, each of which depends only on the
    features along the path to its leaf. This keeps the number of coalitions small.
    """
    shapley_values = {name: np.zeros(len(values)) for name, values in columns.items()}
    for nodes in (
        leaf_tree for tree in trees for leaf_tree in _iter_single_leaf_trees(tree)
    ):
        features = sorted({node["feature"] for node in nodes} - {None})
        coalitions = [
            frozenset(c)
            for size in range(len(features) + 1)
            for c in combinations(features, size)
        ]
        coalition_values = {
            coalition: compute_tree_expectation(nodes, columns, coalition)
            for coalition in coalitions
        }
        for coalition in coalitions:
            for feature in set(features) - coalition:
                inverse_weight = len(features) * math.comb(
                    len(features) - 1, len(coalition)
                )
                shapley_values[feature] += (
                    coalition_values[coalition | {feature}]
                    - coalition_values[coalition]
                ) / inverse_weight
    return shapley_values


def _iter_single_leaf_trees(nodes: list[dict], path: tuple[int, ...] = (0,)):
    node = nodes[path[-1]]
    if node["feature"] is None:
        zero_leaf = {"feature": None, "leaf_value": 0.0}
        yield [
            tree_node if index in path else tree_node | zero_leaf
            for index, tree_node in enumerate(nodes)
        ]
    else:
        for child in (node["if_less"], node["if_not_less"]):
            yield from _iter_single_leaf_trees(nodes, (*path, child))


def get_top_three_features(
    shapley_values: dict, features: list[str], applicant: dict, row_index: int
) -> list[dict]:
    ranked = sorted(
        features,
        key=lambda name: (shapley_values[name][row_index], features.index(name)),
        reverse=True,
    )
    return [
        {
            "feature": n,
            "importance": float(shapley_values[n][row_index]),
            "value": applicant[n],
        }
        for n in ranked[:3]
    ]


def alerts(events: list[dict]) -> list[dict]:
    """Compute alerts for events in the given order by scanning the customer's prior events for each one."""
    histories = defaultdict(list)
    alerts_by_customer = defaultdict(list)
    for event in events:
        customer_id, category = event["customer_id"], event["merchant_category"]
        same_category_events = [
            prior
            for prior in histories[customer_id]
            if prior["merchant_category"] == category
        ]
        gap_days = (
            (event["event_time"] - same_category_events[-1]["event_time"]).days
            if same_category_events
            else 0
        )
        candidates = [
            ("salary_drift", gap_days - 30, category == "SALARY" and gap_days > 31),
            ("utility_drift", gap_days - 30, category == "UTILITIES" and gap_days > 31),
            (
                "cash_hoarding",
                None,
                category == "ATM_WITHDRAWAL" and len(same_category_events) == 2,
            ),
            ("failed_debit", None, event["txn_type"] == "DEBIT_FAILED_NSF"),
        ]
        alerts_by_customer[customer_id] += [
            (event["event_id"], rule, drift)
            for rule, drift, triggered in candidates
            if triggered
        ]
        histories[customer_id].append(event)
    return [
        {
            "customer_id": customer_id,
            "alert_no": alert_no,
            "event_id": event_id,
            "rule": rule,
            "drift_days": drift,
        }
        for customer_id, customer_alerts in alerts_by_customer.items()
        for alert_no, (event_id, rule, drift) in enumerate(customer_alerts, start=1)
    ]
