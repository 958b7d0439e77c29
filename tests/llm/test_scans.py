import hashlib
import re

import pytest

from marketmart.llm import licenses, secret_scan
from tests.llm.helpers import docs_of

LICENSE_TEXTS = [
    None, "", "All rights reserved.", "all RIGHTS reserved all rights reserved", "cc-by cc by cc", "rights reserved all",
    "GNU General  Public\nLicense v3", "general public licenseÉ", "éall rights reserved", "cc by " * 3000,
]


def phrase_places(text):
    fold = str.maketrans(licenses.UPPER, licenses.LOWER)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))
    found = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_match_a_plain_search(spark):
    rows = licenses.scan_licenses(docs_of(spark, LICENSE_TEXTS)).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows}
    assert got == {i: phrase_places(t) for i, t in enumerate(LICENSE_TEXTS, 1)}


def test_notice_with_changed_words_is_found(spark):
    notice = ("Permission is hereby granted, free of any charge, to any person obtaining a copy of this software")
    rows = licenses.scan_licenses(docs_of(spark, ["x " * 50 + notice, "permission to copy this software"])).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit", ""]
    assert 0.7 <= rows[0].score < 1 and rows[1].score == 0


RELATED_LICENCES = [
    ("Released under the MIT Press imprint", ""),
    ("Released under the MIT License.", "mit"),
    ("Licensed under the Apache License, Version 1.1", ""),
    ("Licensed under the Apache License, Version 2.0 (the License)", "apache-2.0"),
    ("under the terms of the GNU Affero General Public License", "agpl,gpl"),
    ("under the terms of the GNU Lesser General Public License", "gpl,lgpl"),
    ("the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or", "gpl,gpl-3.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("// SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
    ("# SPDX-License-Identifier: MIT", "mit"),
    ("Creative Commons Attribution-ShareAlike 4.0 International", "cc-by-sa-4.0"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and", "bsl-1.0"),
]


def test_related_licences_are_told_apart(spark):
    rows = licenses.scan_licenses(docs_of(spark, [text for text, _ in RELATED_LICENCES], start=0)).collect()
    assert {RELATED_LICENCES[r.doc_id][0]: r.labels for r in rows} == dict(RELATED_LICENCES)


def test_repeated_rows_and_missing_ids_keep_their_own_result(spark):
    rows = licenses.scan_licenses(docs_of(spark, [(7, "cc by"), (7, "cc by"), (7, "none"), (None, "cc by")])).collect()
    assert sorted((r.doc_id or 0, r.n_base) for r in rows) == [(0, 1), (7, 0), (7, 1), (7, 1)]


# All credentials below are made up for the test.
SECRET_TEXTS = [
    None, "", 'Password = "hunter2hunter2" and token:abc', "AKIA" + "Q" * 12 + " AKIA" + "Q" * 11, "é" * 3 + "0a" * 20,
    "token=secret:abcdefghijkl", "api_key: " + "f" * 40, "apikey='" + "x" * 8 + "' " * 400, "tokenſ=abcdefgh1",
]


def secrets_in(text):
    assign = re.compile(secret_scan.PATTERNS[0][1], re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    return *(sum(f[1] == n for f in found) for n in range(3)), hashlib.sha256(listed.encode()).hexdigest()


def test_named_secrets_match_a_plain_search(spark):
    rows = secret_scan.scan_secrets(docs_of(spark, SECRET_TEXTS), "doc_id", "source").collect()
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows}
    assert got == {i: secrets_in(t) for i, t in enumerate(SECRET_TEXTS, 1)}


def test_mixed_strings_count_only_if_one_owner_has_them(spark):
    own, copied = "aB3" * 10, "xY7" * 10
    docs = docs_of(spark, [f"see {own} here", f"see {copied} here", f"or {copied}", f"and {copied}"])
    rows = secret_scan.scan_secrets(docs, "doc_id", "source").orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["mixed:4:34", "", "", ""]


def test_paths_and_addresses_are_not_secrets(spark):
    texts = ["src/main/java/com/example/HttpServlet2Request", "wiki/2021/List_of_ISO_3166_Country_Codes", "q7Rt2LmX9vBz4KdW8sYp3NhJ"]
    rows = secret_scan.scan_secrets(docs_of(spark, texts), "doc_id", "source").orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["", "", "mixed:0:24"]


def test_values_in_many_repositories_of_one_owner_are_examples(spark):
    rows = [(i, "token=abcdefgh12", "one") for i in range(10)] + [(10, "token=qrstuvwx34", "one"), (10, "token=qrstuvwx34", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.scan_secrets(docs, "doc_id", "source").orderBy("doc_id").collect()
    assert [(r.n_live, r.n_example) for r in found] == [(0, 1)] * 10 + [(1, 0)] * 2


@pytest.mark.parametrize("scan", [licenses.scan_licenses, lambda d: secret_scan.scan_secrets(d, "doc_id", "source")])
def test_empty_table(spark, scan):
    assert scan(docs_of(spark, ["x"]).limit(0)).count() == 0


def test_scans_run_without_python_on_the_executors(spark):
    for found in (licenses.scan_licenses(docs_of(spark, ["x"])), secret_scan.scan_secrets(docs_of(spark, ["x"]), "doc_id", "source")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan
