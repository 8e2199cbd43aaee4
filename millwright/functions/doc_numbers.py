"""Document numbers: TYPE-BBB-YYYY-SEQ.

TYPE is the document type (SO, PO, PRO, GR, SH), BBB the first three
characters of the branch code, YYYY the year and SEQ the counter within type,
branch and year, zero-padded to at least five digits. Older numbers carry the
whole branch code (TYPE-BBB-NNN-YYYY-SEQ); the parser accepts both forms and
gives the documented one back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.columns import col

DOCUMENTED_PATTERN = r"\A([A-Z]+)-([A-Z]{3})-([0-9]{4})-([0-9]+)\z"
LEGACY_PATTERN = r"\A([A-Z]+)-([A-Z]{3})-([0-9]{3})-([0-9]{4})-([0-9]+)\z"


def format_doc_number(
    doc_type: str | Column, branch_code: str | Column, year: str | Column, seq: str | Column, whole_code: bool = False
) -> Column:
    """TYPE-BBB-YYYY-SEQ with SEQ zero-padded to five digits (longer stays whole).

    ``whole_code`` gives the legacy form with the whole branch code
    (TYPE-BBB-NNN-YYYY-SEQ), as older documents carry it.
    """
    branch = col(branch_code) if whole_code else F.substring(col(branch_code), 1, 3)
    return F.format_string("%s-%s-%d-%05d", col(doc_type), branch, col(year), col(seq))


def parse_doc_number(number: str | Column) -> dict[str, Column]:
    """Parts of a stored number: form, doc_type, branch_part, year, seq, canonical.

    ``form`` is 'documented', 'legacy' or null when the text matches neither;
    all parts are null then. A sequence beyond 64 bits has a null ``seq``, but
    its digits stay in ``canonical``.
    """
    n = col(number)
    documented = n.rlike(DOCUMENTED_PATTERN)
    legacy = n.rlike(LEGACY_PATTERN)
    form = F.when(documented, F.lit("documented")).when(legacy, F.lit("legacy"))

    def part(doc_idx: int, legacy_idx: int) -> Column:
        return F.when(documented, F.regexp_extract(n, DOCUMENTED_PATTERN, doc_idx)).when(
            legacy, F.regexp_extract(n, LEGACY_PATTERN, legacy_idx)
        )

    doc_type = part(1, 1)
    branch_part = part(2, 2)
    year = part(3, 4).cast("int")
    seq = part(4, 5).try_cast("bigint")
    digits = F.ltrim(part(4, 5), F.lit("0"))
    digits = F.when(F.length(digits) < 5, F.lpad(digits, 5, "0")).otherwise(digits)
    canonical = F.concat_ws("-", doc_type, branch_part, part(3, 4), digits)
    return {
        "form": form,
        "doc_type": doc_type,
        "branch_part": branch_part,
        "year": year,
        "seq": seq,
        "canonical": F.when(form.isNotNull(), canonical),
    }
