"""Linking of accounts by misspelled contacts, and components of a graph."""

from marketmart.operators.accounts import link_accounts
from marketmart.operators.components import components


def groups(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.person_id, set()).add(r.customer_id)
    return sorted(map(sorted, out.values()))


def test_contacts_with_a_slip_each_are_one_person(spark):
    # Made-up mail addresses: c and d are linked only through the first two, short ones must be equal.
    accounts = [("a", "maria.souza@post.example"), ("b", "maria.souza@post.exmple"), ("c", "mara.souza@post.example"),
                ("d", "mra.souza@post.example"), ("e", "mario.lopez@post.example"), ("f", "ana@x.br"), ("g", "ana@y.br"), ("h", "ana@x.br"),
                ("i", None), ("j", None), ("k", ""), ("a", "maria.souza@post.example")]
    found = link_accounts(spark.createDataFrame(accounts, "customer_id string, contact string"))
    assert found.count() == 11
    assert groups(found) == [["a", "b", "c", "d"], ["e"], ["f", "h"], ["g"], ["i"], ["j"], ["k"]]
    assert link_accounts(spark.createDataFrame([], "customer_id string, contact string")).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {5: 5, 7: 7} | {i: 100 for i in range(100, 161)} | {i: 7 for i in range(200, 260)}
