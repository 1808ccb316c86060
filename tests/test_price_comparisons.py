"""Price levels of stores and two-store baskets against plain computations, over made-up prices."""

import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from shelfstar.plans import reports
from shelfstar.plans.price_levels import store_price_levels
from shelfstar.plans.shopping import cheapest_two_store_trip, unit_price_by_product
from tests.survey_rows import catalogue_frame

STAR = ("no_cidade string, cd_rede string, cd_filial string, ds_rede string, sk_produto long, cd_produto long, ds_produto string, "
        "ds_categoria string, dt_pesquisa date, vl_preco_pesquisado decimal(12,2)")


def star_frame(spark, rows):
    """rows: (city, chain, branch, product, price); products from 900 on are not in the catalogue."""
    return spark.createDataFrame([(city, chain, branch, "REDE " + chain, -3 if code >= 900 else code, code, f"Produto {code}", "MERCEARIA", None,
                                   None if price is None else Decimal(str(price))) for city, chain, branch, code, price in rows], STAR)


def least_squares_levels(rows):
    """Levels from the whole system of equations, for stores that are all linked."""
    rows = [r for r in rows if r[4] and r[3] < 900]
    stores, products = sorted({r[1:3] for r in rows}), sorted({r[3] for r in rows})
    system = np.zeros((len(rows), len(stores) + len(products)))
    for i, row in enumerate(rows):
        system[i, stores.index(row[1:3])] = system[i, len(stores) + products.index(row[3])] = 1
    numbers = np.linalg.lstsq(system, np.log([float(r[4]) for r in rows]), rcond=None)[0][:len(stores)]
    usual = np.mean([numbers[stores.index(r[1:3])] for r in rows])
    return dict(zip(stores, 100 * np.exp(numbers - usual)))


def levels_of(star):
    return {(r.cd_rede, r.cd_filial): r.price_level for r in store_price_levels(star).collect()}


def test_price_levels_solve_each_linked_group(spark):
    rng = random.Random(4)
    # The first group is a chain: neighbouring stores share a single product.
    chain = [("A", "01", f"{s:04d}", p, round(rng.uniform(1, 50), 2)) for s in range(12) for p in (s + 1, s + 2) for _ in range(rng.randint(1, 4))]
    mixed = [("B", "02", f"{s:04d}", 100 + rng.randint(0, 9), round(rng.uniform(1, 50), 2)) for s in range(9) for _ in range(30)]
    ignored = [("B", "02", "0000", 100, None), ("B", "02", "0000", 101, 0), ("B", "03", "0001", 900, 5), ("B", "03", "0002", 101, None)]
    expected = least_squares_levels(chain) | least_squares_levels(mixed) | {("04", "0001"): 100.0}
    lone = [("C", "04", "0001", 200, 7.5)]
    actual = levels_of(star_frame(spark, chain + mixed + ignored + lone))
    assert actual.keys() == expected.keys()
    assert all(actual[s] == pytest.approx(expected[s], rel=1e-6) for s in expected)
    dearer = [(*r[:4], r[4] * 10 if r[3] == 105 else r[4]) for r in mixed]
    scaled = levels_of(star_frame(spark, dearer))
    assert all(scaled[s] == pytest.approx(expected[s], rel=1e-6) for s in scaled)
    assert levels_of(star_frame(spark, [])) == {}


def test_two_store_trip_equals_all_pairs(spark):
    rng = random.Random(9)
    basket = [1, 2, 3, 4]
    # Few distinct prices, so that many pairs tie; some cities miss products.
    rows = [(f"C{c:02d}", f"{c:02d}", f"{s:04d}", p, rng.choice([1, 2, 3, None, None]))
            for c in range(40) for s in range(rng.randint(1, 6)) for p in [*basket, 5]]
    expected = {}
    for city in {r[0] for r in rows}:
        stores = {}
        for _, chain, branch, code, price in (r for r in rows if r[0] == city):
            stores.setdefault((chain, branch), {})[code] = price
        pairs = []
        for a, b in itertools.combinations(sorted(stores), 2):
            best = [min((s[p] for s in (stores[a], stores[b]) if s[p] is not None), default=None) for p in basket]
            if None not in best:
                pairs.append((sum(best), a, b))
        if pairs:
            whole = [sum(s[p] for p in basket) for s in stores.values() if None not in [s[p] for p in basket]]
            cost, a, b = min(pairs)
            expected[city] = (*a, *b, cost, min(whole, default=None))
    actual = {r.no_cidade: tuple(r)[1:] for r in cheapest_two_store_trip(star_frame(spark, rows), basket).collect()}
    assert actual == expected and 5 < len(expected) < 40
    with pytest.raises(ValueError):
        cheapest_two_store_trip(star_frame(spark, rows), [])


def test_unit_prices_of_empty_packs_and_free_products(spark):
    packs = {1: "500GR", 2: " 1KG\t", 3: "0KG", 4: "1DZ", 5: "6UN", 6: "3RL", 7: "2RL"}
    catalogue = catalogue_frame(spark, [(code + 1, str(code), "x", "MERCEARIA", "PCT", pack) for code, pack in packs.items()] + [(99, "1", "y", "z", "PCT", "9KG")])
    prices = {1: 4, 2: 10, 3: 5, 4: 12, 5: 12, 6: 0, 7: 1, 900: 3}
    star = star_frame(spark, [("A", "01", "0001", code, price) for code, price in prices.items()])
    actual = {r.cd_produto: (r.base_unit, r.unit_price, r.times_cheapest) for r in unit_price_by_product(star, catalogue).collect()}
    assert actual == {1: ("KG", 8.0, 1.0), 2: ("KG", 10.0, 1.25), 3: ("KG", None, None), 4: ("UN", 1.0, 1.0), 5: ("UN", 2.0, 2.0),
                      6: ("RL", 0.0, None), 7: ("RL", 0.5, None)}


def test_price_history_is_dealt_out_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(reports, "HISTORY_ROWS_PER_PART", 2)
    star = star_frame(spark, [("CURITIBA", "01", "0001", code, "2.50") for code in range(1, 61)])
    history = reports.price_history(star)
    assert history.count() == 60
    assert history.rdd.getNumPartitions() == 30
