"""Made-up web pages with known article blocks, to train the block labeller.

Pages vary in layout, in whether they use semantic tags or only class names,
and in how much surrounds the article.  Their words are random syllables with
a few words that are typical for a page part.
"""

from __future__ import annotations

import numpy as np

SYLLABLES = "an be ch de el en er es ge he ie in la le lo ma mi na ne no on or ou ra re ri sa se si st ta te th ti to un ver vi wa".split()
# Class words of page parts, and words that often stand in them.
PARTS = {
    "header": ("header masthead branding topbar site-header logo", "welcome home search"),
    "nav": ("nav navbar menu navigation breadcrumb breadcrumbs links tabs", "home about contact products next previous"),
    "ad": ("ad ads advert advertisement banner sponsor sponsored promo promotion", "advertisement sponsored buy now offer"),
    "notice": ("notice cookie cookies consent gdpr alert popup modal message", "cookies accept privacy agree settings"),
    "aside": ("sidebar aside widget related recommended trending popular teaser more", "related popular read also"),
    "form": ("form newsletter subscribe signup login search contact", "email name password submit subscribe send"),
    "comments": ("comments comment comment-list replies reply responses discussion disqus thread", "reply comments says wrote ago like"),
    "share": ("share social sharing buttons toolbar tools meta tags byline", "share tweet print email"),
    "footer": ("footer site-footer copyright legal colophon bottom credits", "copyright © rights reserved terms imprint"),
}
TAGS = {"header": "header", "nav": "nav", "aside": "aside", "form": "form", "footer": "footer", "comments": "section"}
ARTICLE = "content article post entry story main body text post-content entry-content article-body main-content page single".split()
NEUTRAL = "wrap wrapper container row col inner outer box grid layout block left right group section".split()


def labelled_page(rng: np.random.Generator) -> tuple[str, list[int]]:
    """A page, and for each of its text blocks 1 if it belongs to the article and 0 if not."""
    labels: list[int] = []
    pick = lambda some: some[int(rng.integers(len(some)))]
    chance = lambda p: rng.random() < p

    def words(n: int, typical: str = "") -> str:
        own = typical.split()
        out = [pick(own) if own and chance(0.25) else "".join(pick(SYLLABLES) for _ in range(rng.integers(1, 5))) for _ in range(max(1, n))]
        return " ".join(out).capitalize() + pick([".", ".", "", "!"])

    def leaf(tag: str, n: int, label: int, typical: str = "") -> str:
        labels.append(label)
        text = words(n, typical)
        if chance(0.15):
            text = f"<b>{text}</b>"
        return f"<{tag}>{text}</{tag}>" if tag != "p" or chance(0.8) else f"<p>{text}"

    def link_list(n: int, typical: str) -> str:
        items = []
        for _ in range(n):
            labels.append(0)
            items.append(f'<li><a href="/x">{words(rng.integers(1, 4), typical)}</a></li>')
        return f"<ul>{''.join(items)}</ul>"

    def part(kind: str) -> str:
        names, typical = PARTS[kind]
        semantic = kind in TAGS and chance(0.6)
        tag = TAGS[kind] if semantic else pick(["div", "div", "section"])
        named = not semantic or chance(0.4) or kind == "comments"
        attribute = f' {pick(["class", "class", "id"])}="{pick(names.split())}"' if named else ""
        if kind == "nav" or kind in ("header", "aside", "footer") and chance(0.4):
            inside = link_list(rng.integers(2, 9), typical)
        elif kind == "form":
            inside = "".join(leaf(pick(["label", "button", "p"]), rng.integers(1, 6), 0, typical) for _ in range(rng.integers(1, 4)))
        elif kind == "comments":
            inside = leaf("h3", 2, 0, typical)
            for _ in range(rng.integers(1, 6)):
                text = leaf("p", rng.integers(3, 60), 0, typical)
                inside += pick([text, f'<div class="{pick(["comment", "reply", "author", "item"])}">{text}</div>', f"<article>{text}</article>"])
        elif chance(0.5):
            labels.append(0)
            inside = words(rng.integers(2, 30), typical if chance(0.6) else "")
        else:
            inside = "".join(leaf(pick(["p", "p", "div", "h3", "h4"]), rng.integers(1, 40), 0, typical if chance(0.6) else "") for _ in range(rng.integers(1, 4)))
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def article() -> str:
        inside = leaf(pick(["h1", "h1", "h2"]), rng.integers(2, 12), 1) if chance(0.9) else ""
        terse = chance(0.2)  # many short lines, some of them the same
        for _ in range(rng.integers(1, 16)):
            kind = rng.random()
            if kind < 0.75:
                inside += leaf("p", rng.integers(1, 6 if terse or chance(0.15) else 120), 1)
                if terse and chance(0.4):
                    line, n = words(rng.integers(1, 5)), int(rng.integers(2, 8))
                    labels.extend([1] * n)
                    inside += f"<p>{line}</p>" * n
            elif kind < 0.82:
                inside += leaf(pick(["h2", "h3"]), rng.integers(1, 8), 1)
            elif kind < 0.89:
                inside += f"<ul>{''.join(leaf('li', rng.integers(1, 20), 1) for _ in range(rng.integers(1, 6)))}</ul>"
            elif kind < 0.94:
                inside += leaf(pick(["blockquote", "pre", "figcaption"]), rng.integers(3, 40), 1)
            elif kind < 0.96:
                inside += f"<table><tr>{''.join(leaf('td', rng.integers(1, 5), 1) for _ in range(3))}</tr></table>"
            else:
                inside += part(pick(["ad", "share", "aside", "form", "notice"]))
        style = rng.random()
        if style < 0.45:
            return f"<article>{inside}</article>"
        if style < 0.6:
            return f"<main>{inside}</main>"
        if style < 0.95:
            return f'<{pick(["div", "div", "section"])} {pick(["class", "id"])}="{pick(ARTICLE)}">{inside}</div>'
        return inside

    def page() -> str:
        labels.append(0)
        out = f"<html><head><title>{words(rng.integers(2, 10))}</title></head><body>"
        before = [k for k, p in (("notice", 0.2), ("header", 0.4), ("nav", 0.6), ("ad", 0.3), ("aside", 0.2), ("form", 0.1)) if chance(p)]
        after = [k for k, p in (("share", 0.2), ("comments", 0.4), ("aside", 0.35), ("form", 0.25), ("ad", 0.2), ("nav", 0.15), ("notice", 0.1), ("footer", 0.7)) if chance(p)]
        if chance(0.3):
            rng.shuffle(before)
        out += "".join(map(part, before))
        wrapped = chance(0.4)
        out += f'<div class="{pick(NEUTRAL)}">' if wrapped else ""
        out += article() if chance(0.97) else ""
        inside = int(rng.integers(len(after) + 1)) if wrapped else 0
        out += "".join(map(part, after[:inside])) + ("</div>" if wrapped else "") + "".join(map(part, after[inside:]))
        return out + "</body></html>"

    return page(), labels
