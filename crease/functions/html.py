"""Per-page HTML helpers run inside Arrow-batched UDFs.

Landed pages are often truncated or malformed, which Spark's XML functions reject,
so pages are parsed with the standard library's tolerant ``html.parser`` into a
small element tree.  Element tests follow the page conventions of the sources:
a class test is a substring test on the ``class`` attribute, a text test looks at
the element's first direct text node, and "first" means first in document order.
Each function takes one page and returns plain Python values; Spark does the
batching, the partitioning and everything around them.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
import unicodedata
from html.parser import HTMLParser

from pyspark import cloudpickle

# Executors receive these helpers by value; they need only the standard library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    @property
    def cls(self) -> str:
        return self.attrs.get("class") or ""

    def text(self) -> str:
        """All descendant text, concatenated."""
        out: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            else:
                stack.extend(reversed(n.children))
        return "".join(out)

    def first_text(self) -> str:
        """The first direct text node ('' when there is none)."""
        for c in self.children:
            if isinstance(c, str):
                return c
        return ""

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def find_all(self, tags: tuple[str, ...] | None = None, cls: str | None = None, text: str | None = None):
        for n in self.iter():
            if tags is not None and n.tag not in tags:
                continue
            if cls is not None and cls not in n.cls:
                continue
            if text is not None and text not in n.first_text():
                continue
            yield n

    def find(self, tags=None, cls=None, text=None) -> Node | None:
        return next(self.find_all(tags, cls, text), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    try:
        b.feed(html)
        b.close()
    except Exception:
        pass
    return b.root


def squash(text: str | None) -> str:
    """Trim and collapse inner white space."""
    return " ".join((text or "").split())


def clean_name(text: str | None) -> str | None:
    """NFKD, combining marks removed, white space collapsed; empty gives None."""
    if text is None:
        return None
    d = unicodedata.normalize("NFKD", text)
    out = " ".join("".join(c for c in d if not unicodedata.combining(c)).split())
    return out or None


def as_int(text: str | None) -> int | None:
    """An integer as Python's int() reads it (surrounding spaces, a sign); else None."""
    if text is None:
        return None
    try:
        return int(text)
    except ValueError:
        return None


def day_month_year(text: str) -> dt.date | None:
    """Parse '5 November 2016' (full English month name, any case) exactly; else None."""
    try:
        return dt.datetime.strptime(text, "%d %B %Y").date()
    except ValueError:
        return None


# ------------------------------------------------------------------ page extractors


def links(html: str) -> list[tuple[str, str, str]]:
    """(kind, href, text) of team, player and match anchors, first anchor per (kind, href)."""
    seen: dict[tuple[str, str], str] = {}
    for a in parse(html).find_all(("a",)):
        if "href" not in a.attrs:
            continue
        href = a.attrs["href"]
        text = squash(a.text())
        if "/cricket/team/" in href and text:
            kind = "team"
        elif "/cricket/player/" in href and text:
            kind = "player"
        elif "/cricket/series/" in href and "/match/" in href:
            kind = "match"
        else:
            continue
        seen.setdefault((kind, href), text)
    return [(k, h, t) for (k, h), t in seen.items()]


def hrefs(html: str) -> list[str]:
    """Distinct href values of all anchors, in document order."""
    out: dict[str, None] = {}
    for a in parse(html).find_all(("a",)):
        if "href" in a.attrs:
            out.setdefault(a.attrs["href"], None)
    return list(out)


def team_page(html: str) -> dict | None:
    root = parse(html)
    h1 = root.find(("h1",), cls="name")
    if h1 is None:
        return None
    country = root.find(("span", "div"), cls="country")
    return {"name": h1.text().strip(), "country": country.text().strip() if country is not None else "Unknown"}


_DMY = re.compile(r"(\d{1,2}\s+\w+\s+\d{4})")


def player_page(html: str) -> dict | None:
    root = parse(html)
    h1 = root.find(("h1",), cls="name")
    if h1 is None:
        return None
    full = root.find(("div",), cls="full-name")
    born_date = birth_place = None
    born = root.find(("span", "div"), text="Born")
    if born is not None:
        t = born.text()
        m = _DMY.search(t)
        if m:
            born_date = day_month_year(m.group(1))
            rest = t[m.end():].lstrip(", ").strip()
            birth_place = rest or None
    nat = root.find(("span", "div"), cls="nationality")
    bat = root.find(("span", "div"), text="Batting")
    style = None
    if bat is not None:
        bt = bat.text()
        style = "Left" if "Left" in bt else ("Right" if "Right" in bt else None)
    bowl = root.find(("span", "div"), text="Bowling")
    role_el = root.find(("span", "div"), cls="role")
    role = "Batsman"
    if role_el is not None:
        rt = role_el.text().lower()
        for word, label in (("batsman", "Batsman"), ("bowler", "Bowler"),
                            ("all-rounder", "All-rounder"), ("wicket-keeper", "Wicket-keeper")):
            if word in rt:
                role = label
                break
    return {
        "name": h1.text().strip(),
        "full_name": full.text().strip() if full is not None else None,
        "born_date": born_date,
        "birth_place": birth_place,
        "nationality": nat.text().strip() if nat is not None else "Unknown",
        "batting_style": style,
        "role": role,
        "bowling_style": (bowl.text().strip() or None) if bowl is not None else None,
    }


def match_page(html: str) -> dict | None:
    root = parse(html)
    teams = [t for t in (n.text().strip() for n in root.find_all(("div",), cls="team")) if t]
    if len(teams) < 2:
        return None
    mt = root.find(("span", "div"), cls="match-type")
    kind = "odi"
    if mt is not None:
        text = mt.text().lower()
        kind = "test" if "test" in text else "odi" if "odi" in text else "t20" if "t20" in text else "odi"
    date_el = root.find(("span", "div"), cls="date")
    venue_el = root.find(("span", "div"), cls="venue")
    venue_name = venue_city = None
    if venue_el is not None:
        parts = venue_el.text().split(",")
        venue_name = parts[0].strip()
        venue_city = parts[1].strip() if len(parts) > 1 else ""
    series = root.find(("span", "div"), cls="series")
    return {
        "match_type": kind,
        "home_team": teams[0],
        "away_team": teams[1],
        "match_date": day_month_year(date_el.text()) if date_el is not None else None,
        "venue_name": venue_name,
        "venue_city": venue_city,
        "series": series.text().strip() if series is not None else None,
    }


def ball_commentary(html: str) -> list[dict]:
    out = []
    for pos, el in enumerate(parse(html).find_all(("div",), cls="ball")):
        over = el.find(("span",), cls="over")
        ball = el.find(("span",), cls="ball")
        over_no = as_int(over.text()) if over is not None else None
        ball_no = as_int(ball.text()) if ball is not None else None
        if not over_no or not ball_no:
            continue
        runs = el.find(("span",), cls="runs")
        wicket = el.find(("span",), cls="wicket")
        comm = el.find(("span",), cls="commentary")
        out.append({
            "pos": pos,
            "over_number": over_no,
            "ball_number": ball_no,
            "runs_scored": (as_int(runs.text()) if runs is not None else None) or 0,
            "is_wicket": wicket is not None,
            "wicket_type": wicket.text().strip() if wicket is not None else None,
            "is_wide": el.find(("span",), cls="wide") is not None,
            "is_no_ball": el.find(("span",), cls="noball") is not None,
            "commentary": comm.text().strip() if comm is not None else None,
        })
    return out


# ------------------------------------------------------------------ scorecards

_KEY = re.compile(r"\d{4,}")
_TOSS = re.compile(r"toss:\s*([^,]+),\s*(bat|bowl)\b", re.IGNORECASE)


def _cells(row: Node) -> list[str]:
    """Non-empty text nodes under the row's cells (a blank cell shifts the columns)."""
    out = []
    for td in row.find_all(("td",)):
        for c in td.children:
            if isinstance(c, str) and c.strip():
                out.append(c.strip())
    return out


def _score(text: str | None) -> tuple[int | None, int | None]:
    if not text:
        return None, None
    runs, _, wkts = text.strip().partition("/")
    return as_int(runs), as_int(wkts) if wkts else None


def _overs(text: str | None) -> float | None:
    if not text:
        return None
    t = text.strip()
    return float(t) if re.fullmatch(r"\d{1,4}(\.\d)?", t) else None


def scorecard(html: str, url: str, key_pattern: re.Pattern = _KEY) -> dict:
    """One match document (as nested dicts) and a list of warnings for one scorecard page."""
    root = parse(html)
    warnings: list[str] = []
    m = key_pattern.search(url or "")
    key = m.group(0) if m else None
    if key is None:
        warnings.append("no match key in url")
    title = root.find(("title",))
    venue = root.find(None, cls="venue")
    team_names = [clean_name(h.text()) for h in root.find_all(("h2",), cls="team")][:2]
    team_names = [t for t in team_names if t]
    if len(team_names) < 2:
        warnings.append("fewer than two teams")
    info = root.find(None, cls="match-info")
    info_text = info.text() if info is not None else ""
    toss = None
    tm = _TOSS.search(info_text)
    if tm:
        toss = {"winner": {"name": clean_name(tm.group(1)), "source_key": None}, "decision": tm.group(2).lower()}
    innings = []
    for no, div in enumerate(root.find_all(("div",), cls="innings"), start=1):
        h3 = div.find(("h3",))
        bat_team = None
        if h3 is not None:
            h = clean_name(h3.text()) or ""
            idx = h.find(" innings")
            bat_team = clean_name(h[:idx]) if idx > 0 else None
        bat_team = bat_team or (team_names[0] if team_names else "Unknown")
        others = [t for t in team_names if t != bat_team]
        bowl_team = others[0] if others else None
        score_el, overs_el = div.find(None, cls="score"), div.find(None, cls="overs")
        runs, wkts = _score(score_el.text() if score_el is not None else None)
        batting, bowling = [], []
        for table in div.find_all(("table",), cls="batting"):
            for tr in table.find_all(("tr",)):
                c = _cells(tr)
                if len(c) < 2 or c[0].lower().startswith("extras") or c[0].lower().startswith("total"):
                    continue
                vals = [as_int(x) for x in c[2:6]] + [None] * 4
                batting.append({
                    "player": {"name": clean_name(c[0]), "source_key": None},
                    "position": len(batting) + 1, "runs": vals[0], "balls": vals[1], "minutes": None,
                    "fours": vals[2], "sixes": vals[3], "how_out": clean_name(c[1]), "bowler": None, "fielder": None,
                })
        for table in div.find_all(("table",), cls="bowling"):
            for tr in table.find_all(("tr",)):
                c = _cells(tr)
                if len(c) < 5:
                    continue
                bowling.append({
                    "player": {"name": clean_name(c[0]), "source_key": None}, "overs": _overs(c[1]), "econ": None,
                    "maidens": as_int(c[2]), "runs": as_int(c[3]), "wickets": as_int(c[4]),
                    "wides": None, "no_balls": None,
                })
        innings.append({
            "innings_no": no,
            "batting_team": {"name": bat_team, "source_key": None},
            "bowling_team": {"name": bowl_team, "source_key": None} if bowl_team else None,
            "runs": runs, "wickets": wkts, "overs": _overs(overs_el.text() if overs_el is not None else None),
            "declared": False, "follow_on_enforced": False,
            "batting": batting, "bowling": bowling, "fielding": [], "deliveries": [],
        })
    if not innings:
        warnings.append("no innings")
    return {
        "source_match_key": key,
        "day_night": "day/night" in info_text.lower(),
        "dl_method": "D/L" in info_text or "DLS" in info_text,
        "venue": {"name": clean_name(venue.text()), "city": None, "country": None, "source_key": None}
        if venue is not None and clean_name(venue.text()) else None,
        "teams": [{"name": t, "source_key": None} for t in team_names],
        "toss": toss,
        "aliases": [clean_name(title.text())] if title is not None and clean_name(title.text()) else [],
        "innings": innings,
        "warnings": warnings,
    }
