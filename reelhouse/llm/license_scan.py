"""Find the licence of every file of a source tree.

A licence statement is a line that contains a word that licences use.  Distinct
statements are compared with the standard notices in ``NOTICES`` by the cosine of
their TF-IDF vectors, with document frequencies over all distinct statements and
notices.  Licence files are also compared as a whole with the licence texts in
the folder ``licenses``.  A file has the licence of its most similar text or else
statement, when that reaches ``min_text_similarity`` or ``min_similarity``.

Close licences have nearly the same words, so the licence that a statement names
must be the notice's as well: its family, version and terms such as NonCommercial.
A name that a comment wraps is read from the next lines too.

A file without a statement of its own inherits from the nearest directory at or
above its own that holds a licence file, by a join of each directory's ancestors
with the directories of licence files.  Where that licence is not known, neither
is the file's.  A notice file counts only when it states a licence.

Everything is a DataFrame expression.  Equal statements are merged before they
are compared, and files of one directory before ancestors are joined.

Files with a null path are reported without inheritance, and null texts have no
statement.  Ties go to the name that sorts first.  Repeated rows are reported
each.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import free_name, written

# Full names of licences by SPDX identifier.
NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-1.1": "Apache License, Version 1.1",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License, version 1.0",
    "EPL-2.0": "Eclipse Public License, version 2.0",
    "GPL-1.0": "GNU General Public License, version 1",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.0": "GNU Library General Public License, version 2",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-1.1": "Mozilla Public License, version 1.1",
    "MPL-2.0": "Mozilla Public License, version 2.0",
} | {
    f"CC-BY{short}-{version}": f"Creative Commons Attribution{long} {version} International License"
    for short, long in {
        "": "", "-NC": "-NonCommercial", "-SA": "-ShareAlike", "-ND": "-NoDerivatives",
        "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives",
    }.items()
    for version in ("2.0", "2.5", "3.0", "4.0")
}
# Short standard notices and their licences.
NOTICES = {
    notice: license
    for license, name in NAMES.items()
    for notice in (
        name, f"Licensed under the {name}", f"Released under the {name}", f"This work is licensed under the {name}",
        f"This work is licensed under a {name}", f"SPDX-License-Identifier: {license}", f"License: {license}", f"Licensed under {license}",
    )
} | {
    f"Licensed under CC BY{license[5:-4]} {license[-3:]}": license for license in NAMES if license.startswith("CC-BY")
} | {
    f"SPDX-License-Identifier: {license}-{which}": license for license in NAMES if "GPL" in license for which in ("only", "or-later")
} | {
    f"it under the terms of the {name}, as published by": license for license, name in NAMES.items() if "GPL" in license
} | {
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD-3-Clause",
    "Redistribution and use in source and binary forms, with or without; binary form must reproduce": "BSD-2-Clause",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "MIT",
    "Permission to use, copy, modify, and/or distribute this software for any purpose": "ISC",
    "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0": "MPL-2.0",
}
TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted((package_files("reelhouse.llm") / "licenses").iterdir(), key=lambda file: file.name)
    if file.name.endswith(".txt")
}
STATEMENT = r"(?i)licen[cs]e|redistribution|permission is hereby|permission to use|spdx|general public|creative commons|\bCC[ -]BY"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([._-][^/]*)?$"
NOTICE_FILE = r"(?i)(^|/)notice([._-][^/]*)?$"
# A licence's name, with its version before or after it.
CC_TERMS = r"(?:[\W_]*(?:non\W?commercial|share\W?alike|no\W?deriv\w*|\b(?:nc|sa|nd)\b))*"
NAMED = (
    r"(?is)(?:\bv(?:ersion)?\W*(\d(?:\.\d)?)\W+of\W+the\W+(?:gnu\W+)?|(\d)\W+clause\W+)?"
    r"((?:\b(?:affero|lesser|library)\W+)?\bgeneral\W+public\W+licen[cs]e|\b[al]?gpl|\bapache(?:\W+software)?\W+licen[cs]e|\bapache(?=\W*v?\W*\d)"
    r"|\bmozilla\W+public\W+licen[cs]e|\bmpl|\beclipse\W+public\W+licen[cs]e|\bepl|\bboost\W+software\W+licen[cs]e|\bbsl(?=\W*1)|\bbsd"
    rf"|\bcc0|\bcc\W+by{CC_TERMS}|\bcreative\W+commons\W+attribution{CC_TERMS}|\battribution{CC_TERMS}(?=\W+\d\.\d)"
    r"|\bmit\W+licen[cs]e|(?-i:\b(?:MIT|ISC)\b))"
    r"(?:\W+\(?[al]?[gm]pl\b)?(?:\W+as\W+published\W.{0,90}?(?=\bversion))?(?:\W+either)?\W*(?:v(?:ersion)?)?\W*(\d(?:\.\d)?(?!\d))?"
)


def terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)"), "")


def licence_named(text: Column) -> Column:
    """Family, terms and version of the first licence that ``text`` names, in one spelling; empty when it names none."""
    name = F.lower(F.regexp_extract(text, NAMED, 3))
    version = F.concat(*(F.regexp_extract(text, NAMED, group) for group in (1, 2)))
    version = F.regexp_replace(F.when(version != "", version).otherwise(F.regexp_extract(text, NAMED, 4)), r"\.0$", "")
    families = {
        "affero|agpl": "agpl", "lesser|library|lgpl": "lgpl", "general|gpl": "gpl", "apache": "apache", "mozilla|mpl": "mpl", "eclipse|epl": "epl",
        "boost|bsl": "bsl", "bsd": "bsd", "cc0": "cc0", "attribution|cc": "cc",
    }
    family = F.lit("")
    for pattern, short in reversed(families.items()):
        family = F.when(name.rlike(pattern), F.lit(short)).otherwise(family)
    marks = [F.when(name.rlike(p), F.lit(m)) for p, m in ((r"commercial|\bnc\b", "nc"), (r"alike|\bsa\b", "sa"), (r"deriv|\bnd\b", "nd"))]
    named = F.when(name.rlike("^mit"), F.lit("mit")).when(name == "isc", F.lit("isc")).otherwise(F.trim(F.concat_ws(" ", family, *marks, version)))
    clauses = F.when(text.rlike(r"(?i)advertising\W+materials"), F.lit("bsd 4")).when(text.rlike(r"(?i)\bendorse\b"), F.lit("bsd 3"))
    clauses = clauses.when(text.rlike(r"(?i)binary\W+form\W+must\W+reproduce"), F.lit("bsd 2"))
    terms_of_use = F.when(text.rlike(r"(?i)redistribution\W+and\W+use\W+in\W+source"), clauses)
    return F.coalesce(terms_of_use, F.when(name == "", F.lit("")).otherwise(named))


def statement_licenses(
    statements: DataFrame, notices: dict[str, str], licenses: dict[str, str], min_similarity: float, min_text_similarity: float
) -> DataFrame:
    """``(id, license, similarity)`` for each distinct statement or whole text that is like a notice or licence text.

    ``statements`` has ``id``, ``statement``, ``named`` and ``whole``.
    """
    standard = [(text, license, False) for text, license in notices.items()] + [(text, license, True) for license, text in licenses.items()]
    rows = F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(row, ("statement", "license", "whole")))) for row in standard))
    known = statements.sparkSession.range(1).select(F.inline(rows)).select(
        F.concat_ws(" ", "license", F.sha2("statement", 256)).alias("id"), "statement", "license", "whole",
        licence_named(F.col("license")).alias("named"), (licence_named(F.col("statement")) == "").alias("unnamed"),
    )
    distinct = statements.groupBy("id").agg(*(F.first(c).alias(c) for c in ("statement", "whole", "named")))
    texts = written(known.unionByName(distinct.withColumns({"license": F.lit(""), "unnamed": F.lit(False)})), "license-texts")
    about = ["id", "license", "whole", "named", "unnamed"]
    counts = texts.select(*about, F.explode(terms(F.col("statement"))).alias("term")).groupBy(*about, "term").agg(F.count("*").alias("tf"))
    idf = counts.groupBy("term").agg(F.log((texts.count() + 1) / F.count("*")).alias("idf"))
    weights = written(counts.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf")), "license-weights")
    norms = weights.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    unit = written(weights.join(norms, "id").select(*about, "term", (F.col("weight") / F.col("norm")).alias("unit")), "license-vectors")
    notice = unit.where("license != ''").select(
        "license", "term", "whole", "unnamed", F.col("id").alias("notice"), F.col("named").alias("notice_named"), F.col("unit").alias("notice_unit")
    )
    like = unit.where("license = ''").drop("license", "unnamed").join(notice, ["term", "whole"])
    like = like.where((F.col("named") == F.col("notice_named")) | F.col("unnamed") & F.col("notice_named").startswith(F.col("named")))
    like = like.groupBy("id", "whole", "license", "notice").agg(F.sum(F.col("unit") * F.col("notice_unit")).alias("similarity"))
    enough = F.col("similarity") >= F.when(F.col("whole"), min_text_similarity).otherwise(min_similarity)
    best = like.where(enough).groupBy("id").agg(F.min(F.struct((-F.round("similarity", 9)).alias("order"), "license")).alias("best"))
    return best.select("id", "best.license", (-F.col("best.order")).alias("similarity"))


def statements_of(text: Column, license_file: Column) -> Column:
    """The statements of a file with the licence each names, and the whole text of a licence file."""
    lines = F.split(text, "\n")

    def statement(line: Column, at: Column) -> Column:
        after = F.when(line.rlike("(?i)redistribution and use"), 30).otherwise(4)
        near = licence_named(F.array_join(F.slice(lines, at + 1, after), "\n"))
        return F.when(line.rlike(STATEMENT), F.struct(line.alias("statement"), near.alias("named"), F.lit(False).alias("whole")))

    found = F.array_compact(F.transform(lines, statement))
    title = licence_named(text)
    of_file = F.transform(found, lambda s: F.struct(s.statement.alias("statement"), F.when(title != "", title).otherwise(s.named).alias("named"), s.whole.alias("whole")))
    whole = F.array(F.struct(text.alias("statement"), title.alias("named"), F.lit(True).alias("whole")))
    return F.when(license_file, F.concat(of_file, whole)).otherwise(found)


def directory(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def license_of_files(
    files: DataFrame,
    path: str = "path",
    text: str = "text",
    notices: dict[str, str] = NOTICES,
    min_similarity: float = 0.5,
    licenses: dict[str, str] = TEXTS,
    min_text_similarity: float = 0.85,
) -> DataFrame:
    """``files`` without its text, plus ``license``, ``similarity`` and ``inherited_from``, which replace columns of these names."""
    row = free_name(files, "file_row")
    kept = [c for c in files.columns if c.lower() not in ("license", "similarity", "inherited_from", text.lower())]
    lines = statements_of(F.col(text), F.coalesce(F.col(path).rlike(LICENSE_FILE), F.lit(False)))
    found = written(
        files.withColumn(row, F.monotonically_increasing_id()).select(row, *kept, lines.alias("statements")), "license-files"
    )
    statements = found.select(row, F.inline("statements")).withColumn(
        "id", F.sha2(F.concat_ws("\n", F.col("whole").cast("string"), "named", "statement"), 256)
    )
    own = statements.select(row, "id", "whole").join(statement_licenses(statements, notices, licenses, min_similarity, min_text_similarity), "id")
    own = own.groupBy(row).agg(F.min(F.struct((~F.col("whole")).alias("part"), (-F.col("similarity")).alias("order"), "license")).alias("own"))
    own = written(found.drop("statements").join(own, row, "left"), "license-own")

    holds = F.col(path).rlike(LICENSE_FILE) & (F.col("own").isNotNull() | ~F.col(path).rlike(NOTICE_FILE))
    holders = own.where(holds).groupBy(directory(F.col(path)).alias("holder")).agg(
        F.min("own").alias("given")
    )
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = own.where(F.col("own").isNull() & F.col(path).isNotNull()).select(directory(F.col(path)).alias("folder")).distinct()
    nearest = folders.select("folder", F.explode(F.array_distinct(ancestors)).alias("holder")).join(holders, "holder")
    nearest = nearest.groupBy("folder").agg(F.max_by(F.struct("holder", "given.license"), F.length("holder")).alias("near"))
    files_own = own.withColumn("folder", F.when(F.col("own").isNull(), directory(F.col(path))))
    return files_own.join(nearest, "folder", "left").select(
        *kept,
        F.coalesce("own.license", "near.license").alias("license"),
        (-F.col("own.order")).alias("similarity"),
        F.col("near.holder").alias("inherited_from"),
    )
