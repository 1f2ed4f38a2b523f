"""Brute-force reference implementations of the analyses in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from fractions import Fraction
from itertools import combinations, count
from math import exp, lgamma, log
from statistics import fmean
from typing import NamedTuple

import numpy as np


class Line(NamedTuple):
    invoice: str
    stock_code: str
    description: str
    quantity: float
    invoice_ts: datetime
    price: float
    customer_id: int
    country: str


class Customer(NamedTuple):
    x: int
    tx: float
    tenure: float
    idle: float
    mean_spend: float


def upper_outlier_limit(values: Sequence[float]) -> float:
    low, high = np.percentile(values, [1, 99])
    return float(high + 1.5 * (high - low))


def prepare_lines(records: Iterable[Sequence]) -> list[Line]:
    lines = [Line(*record) for record in records if None not in tuple(record)]
    lines = [line for line in lines if "C" not in line.invoice and line.quantity > 0]
    quantity_cap = upper_outlier_limit([line.quantity for line in lines])
    price_cap = upper_outlier_limit([line.price for line in lines])
    return [
        line._replace(
            quantity=min(line.quantity, quantity_cap), price=min(line.price, price_cap)
        )
        for line in lines
    ]


def paying_customers(lines: Iterable[Line], as_of: datetime) -> dict[int, Customer]:
    histories = defaultdict(list)
    for line in lines:
        if line.invoice_ts <= as_of:
            histories[line.customer_id].append(line)
    customers = {}
    for customer_id, history in histories.items():
        times = [line.invoice_ts for line in history]
        x = len({line.invoice for line in history})
        spend = round(sum(line.quantity * line.price for line in history), 8)
        durations = max(times) - min(times), as_of - min(times), as_of - max(times)
        if spend > 0:
            customers[customer_id] = Customer(
                x, *[d.days / 7 for d in durations], spend / x
            )
    return customers


def repeat_customers(lines: Iterable[Line], as_of: datetime) -> dict[int, Customer]:
    return {key: c for key, c in paying_customers(lines, as_of).items() if c.x > 1}


def log_beta(u: float, v: float) -> float:
    return lgamma(u) + lgamma(v) - lgamma(u + v)


def purchase_log_likelihood(parameters: Sequence[float], c: Customer) -> float:
    r, alpha, a, b = parameters
    log_alive = log_beta(a, b + c.x) - (r + c.x) * log(alpha + c.tenure)
    log_churned = (
        log_beta(a + 1, c.x - 1 + b) - (r + c.x) * log(alpha + c.tx) if c.x else -np.inf
    )
    log_sum_exp = max(log_alive, log_churned) + log(
        1 + exp(-abs(log_alive - log_churned))
    )
    return lgamma(r + c.x) - lgamma(r) + r * log(alpha) - log_beta(a, b) + log_sum_exp


def spend_log_likelihood(parameters: Sequence[float], c: Customer) -> float:
    p, q, v = parameters
    px, m = p * c.x, c.mean_spend
    log_terms = (
        q * log(v) + (px - 1) * log(m) + px * log(c.x) - (px + q) * log(v + c.x * m)
    )
    return log_terms - log_beta(px, q)


def purchase_objective(
    customers: Iterable[Customer], penalty: float = 0.01
) -> Callable:
    customers = list(customers)
    max_tenure = max(c.tenure for c in customers)

    def objective(parameters: Sequence[float]) -> float:
        r, alpha, a, b = parameters
        mean_log_likelihood = fmean(
            purchase_log_likelihood(parameters, c) for c in customers
        )
        return (
            penalty * (r**2 + (alpha / max_tenure) ** 2 + a**2 + b**2)
            - mean_log_likelihood
        )

    return objective


def spend_objective(customers: Iterable[Customer]) -> Callable:
    customers = list(customers)

    def objective(parameters: Sequence[float]) -> float:
        mean_log_likelihood = fmean(
            spend_log_likelihood(parameters, c) for c in customers
        )
        return 0.01 * sum(value**2 for value in parameters) - mean_log_likelihood

    return objective


def minimise(objective: Callable, n_parameters: int) -> list[float]:
    """Minimise ``objective`` by coordinate search in log space, halving the step when it stalls."""
    best, step = [1.0] * n_parameters, 1.0
    best_loss = objective(best)
    while step > 1e-6:
        previous_loss = best_loss
        for index in range(n_parameters):
            for factor in (exp(step), exp(-step)):
                trial = [
                    value * factor if i == index else value
                    for i, value in enumerate(best)
                ]
                if (loss := objective(trial)) < best_loss:
                    best, best_loss = trial, loss
        if previous_loss - best_loss < 1e-12:
            step /= 2
    return best


def dropout_odds(parameters: Sequence[float], c: Customer) -> float:
    r, alpha, a, b = parameters
    return (
        a / (b + c.x - 1) * ((alpha + c.tenure) / (alpha + c.tx)) ** (r + c.x)
        if c.x
        else 0.0
    )


def expected_purchases(parameters: Sequence[float], c: Customer, weeks: float) -> float:
    """Compute expected purchases by the published BG/NBD formula, without Euler's transformation."""
    r, alpha, a, b = parameters
    z = weeks / (alpha + c.tenure + weeks)
    term = series = (1 - z) ** (r + c.x)
    for j in count():
        term *= (r + c.x + j) * (b + c.x + j) / (a + b + c.x - 1 + j) / (j + 1) * z
        series += term
        if abs(term) <= 1e-17 * abs(series):
            break
    return (
        (a + b + c.x - 1) / (a - 1) * (1 - series) / (1 + dropout_odds(parameters, c))
    )


def expected_order_value(parameters: Sequence[float], c: Customer) -> float:
    p, q, v = parameters
    return p * (v + c.x * c.mean_spend) / (p * c.x + q - 1)


def lifetime_value(
    purchase_params: Sequence[float],
    spend_params: Sequence[float],
    c: Customer,
    months: int,
):
    cumulative = [
        expected_purchases(purchase_params, c, 4.345 * month)
        for month in range(months + 1)
    ]
    discounted = sum(
        (cumulative[i] - cumulative[i - 1]) / 1.01**i for i in range(1, months + 1)
    )
    return expected_order_value(spend_params, c) * discounted


def purchase_count_probability(
    parameters: Sequence[float], tenure: float, k: int
) -> float:
    r, alpha, a, b = parameters

    def nbd_pmf(j: int) -> float:
        coefficient = exp(lgamma(r + j) - lgamma(r) - lgamma(j + 1))
        return (
            coefficient
            * (alpha / (alpha + tenure)) ** r
            * (tenure / (alpha + tenure)) ** j
        )

    probability = exp(log_beta(a, b + k) - log_beta(a, b)) * nbd_pmf(k)
    if k:
        at_least_k = 1 - sum(map(nbd_pmf, range(k)))
        probability += exp(log_beta(a + 1, b + k - 1) - log_beta(a, b)) * at_least_k
    return probability


def assign_tiers(values: dict, labels: str) -> dict:
    ordered = sorted(values.values())
    edges = [
        ordered[j * (len(ordered) - 1) // len(labels)] for j in range(1, len(labels))
    ]
    return {
        key: labels[sum(edge < value for edge in edges)]
        for key, value in values.items()
    }


def nonempty_subsets(codes: Iterable[str]) -> list[tuple[str, ...]]:
    ordered = sorted(set(codes))
    return [
        subset
        for size in range(1, len(ordered) + 1)
        for subset in combinations(ordered, size)
    ]


def frequent_sets(
    baskets: Sequence[Iterable[str]], min_support: Fraction
) -> dict[tuple, int]:
    counts = Counter(
        itemset for basket in baskets for itemset in nonempty_subsets(basket)
    )
    return {
        itemset: n for itemset, n in counts.items() if n >= min_support * len(baskets)
    }


def ranked_association_rules(
    baskets: Sequence[Iterable[str]], min_support: Fraction
) -> list[tuple]:
    """Return each rule's antecedent, consequent and basket count, ordered by descending lift."""
    counts = frequent_sets(baskets, min_support)
    rules = [
        (
            -Fraction(n, counts[antecedent] * counts[consequent]),
            -n,
            antecedent,
            consequent,
        )
        for itemset, n in counts.items()
        for antecedent in nonempty_subsets(itemset)
        if (consequent := tuple(code for code in itemset if code not in antecedent))
    ]
    return [(list(left), list(right), -n) for _, n, left, right in sorted(rules)]


def top_recommended_product(lines: Iterable[Line]) -> str:
    baskets = defaultdict(set)
    for line in lines:
        baskets[line.invoice].add(line.stock_code)
    _, consequent, _ = ranked_association_rules(
        list(baskets.values()), Fraction(1, 100)
    )[0]
    return consequent[0]
