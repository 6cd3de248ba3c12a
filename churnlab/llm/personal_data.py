"""Personal data in texts, found by growing outwards from anchors.

One Aho-Corasick pass over a text finds what such data cannot do without: an
at-sign, a plus, a scheme, a digit, or a word that announces a secret. At each
anchor a small parser looks at its surroundings only, fixes where the item
begins and ends, and checks it (octets, check digits, number of digits).
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order of the result; the first four are always looked for in the same way.
BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "iban", "login", "secret")
SCHEMA = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account number per country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_of(length: int) -> re.Pattern:
    fours, rest = divmod(length - 4, 4)
    return re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "") + "(?![A-Za-z0-9])")


#: By country, so that a number ends where it must and takes in no word after it; ``_IBAN`` is for countries not listed.
_IBANS = {country: _iban_of(length) for length, countries in _IBAN_LENGTHS.items() for country in countries.split()}
_LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
_SECRET = re.compile(r"(?:password|passwd|token|secret|api_key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{8,})", re.IGNORECASE)
_KEY_ID = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")
#: Words that announce a secret, in the cases they are written in.
_CUES = [f(w) for w in ("password", "passwd", "token", "secret", "api_key") for f in (str.lower, str.upper, str.capitalize)]


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    anchors = {"@": "email", "+": "phone", "://": "login", "AKIA": "key", **dict.fromkeys(string.digits, "digit"), **dict.fromkeys(_CUES, "secret")}
    for text, kind in anchors.items():
        found.add_word(text, (kind, len(text)))
    found.make_automaton()
    return found


_ANCHORS = _anchors()


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban(account: str) -> bool:
    """Whether the check digits of an international account number are right."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive, sorted by kind and start.

    Within a kind, spans are the leftmost that do not overlap. What looks like
    an item but fails its check is passed over as a whole.
    """
    text = text or ""
    spans: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)  # up to where each kind has been read

    def read(kind: str, match: re.Match | None, valid, group: int = 0) -> None:
        if match and match.start() >= done[kind]:
            done[kind] = match.end()
            if valid(match.group(group)):
                spans.append((kind, *match.span(group)))

    for last, (anchor, length) in _ANCHORS.iter(text):
        at = last - length + 1
        if anchor == "digit":
            first = at == 0 or not "0" <= text[at - 1] <= "9"
            if at >= done["ip"] and (first or at == done["ip"]):
                read("ip", _IP.match(text, at), lambda m: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.split(".")))
            if at >= done["card"] and (first or at == done["card"]):
                read("card", _CARD.match(text, at), lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d))
            if first and at >= 2 and not text[at - 3 : at - 2].isalnum():
                read("iban", _IBANS.get(text[at - 2 : at], _IBAN).match(text, at - 2), iban)
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                done["email"] = domain.end()
                spans.append(("email", start, domain.end()))
        elif anchor == "phone":
            read("phone", _PHONE.match(text, at), lambda m: 8 <= sum(map(str.isdigit, m)) <= 15)
        elif anchor == "login":
            read("login", _LOGIN.match(text, at), bool, 1)
        elif anchor == "secret":
            read("secret", _SECRET.match(text, at), bool, 1)
        else:
            read("secret", _KEY_ID.match(text, at), bool)
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, ids: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id columns, counts of the ``BASE`` kinds, a digest of their spans, and all ``spans``.

    ``spans`` lists ``kind:start:end``, joined by commas. A null text counts as empty and has none.
    """

    @F.pandas_udf(SCHEMA)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = find_spans(t)
            base = [s for s in spans if s[0] in BASE]
            counts = [sum(s[0] == kind for s in base) for kind in BASE]
            rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select(*ids, found(F.col(text)).alias("_found")).select(*ids, "_found.*")


def masked(text: str | None) -> str:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    text, out, at = text or "", [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
            at = end
    return "".join([*out, text[at:]])
