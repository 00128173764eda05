"""Made-up web pages with known article blocks, from which the page block labeller learns.

Layouts, element names and class names are drawn at random, and the words of articles are invented,
so the labeller has to go by structure and by the usual words of page furniture. Articles and furniture
lie inside up to four more elements each, whose names say nothing of what they hold; many of these
names are invented, so that the labeller learns to pass over unknown ones.
"""

from __future__ import annotations

from random import Random

#: For each kind of page furniture: elements, names for class or id, and typical words.
FURNITURE = {
    "menu": (("nav", "ul", "div"), ("nav", "menu", "navbar", "main-menu", "breadcrumbs", "topnav", "app-bar", "toolbar", "tabs"), "home about contact products news archive login search start kontakt accueil inicio startseite"),
    "header": (("header", "div"), ("header", "masthead", "site-header", "banner", "topbar", "branding", "head", "top"), "welcome official site sign in search"),
    "footer": (("footer", "div", "address"), ("footer", "site-footer", "bottom", "copyright", "legal", "colophon", "foot", "site-info"), "© copyright all rights reserved privacy terms imprint contact last updated powered by impressum datenschutz mentions légales aviso legal | webmaster"),
    "scriptless": (("noscript", "object"), ("",), "please enable javascript flash player your browser does not support required"),
    "sidebar": (("aside", "div"), ("sidebar", "widget", "related", "side", "popular", "recommended", "related-links", "most-read", "recent-posts", "widget-area"), "related popular most read more articles tags follow us"),
    "notice": (("div", "section", "p"), ("cookie", "notice", "consent", "alert", "gdpr", "cookie-banner"), "we use cookies accept settings by continuing you agree"),
    "advert": (("div", "aside", "ins"), ("ad", "ads", "advert", "sponsored", "promo", "ad-slot"), "advertisement sponsored buy now offer sale free"),
    "form": (("form", "div"), ("form", "newsletter", "subscribe", "signup", "login", "search-form"), "subscribe email name password send submit newsletter"),
    "comments": (("section", "div", "ol"), ("comments", "comment", "comment-list", "discussion", "replies", "disqus"), "comments reply says posted report thanks great post"),
    "sharing": (("div", "ul"), ("share", "social", "share-buttons", "follow"), "share tweet facebook email print"),
}
#: Names of elements that hold any part of a page.
WRAPPERS = "page site wrapper wrap container outer inner layout row col column columns grid primary main content area body site-content site-main content-area hfeed section block region panel box center left".split()
#: Names of the elements right around an article.
POSTS = "post type-post status-publish hentry entry article story single blog-post node text document documentation card item".split()
BODIES = ((("article", "main"), ("", "post", "article", "entry", "story")), (("div", "section", "td"), ("content", "post-content", "article-body", "entry-content", "main-text", "story", "text", "")))
SYLLABLES = "the an er on re en ti es or ed st nd to it is ha ou ing tion ver sch keit que ment la de los ción eau ri mo ka lu".split()


class PageMaker:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def words(self, least: int, most: int) -> str:
        r = self.random
        return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(r.randint(least, most))).capitalize() + r.choice((".", ".", "", "?"))

    def opened(self, names: tuple[str, ...], classes: tuple[str, ...]) -> tuple[str, str]:
        r = self.random
        element, name = r.choice(names), r.choice(classes)
        # generic elements are told apart by their names, the others often have none
        named = name and (element in ("div", "section", "ul", "ol", "p", "td") or r.random() < 0.5)
        return f"<{element}{f' {r.choice(("class", "class", "id"))}="{name}"' if named else ''}>", f"</{element}>"

    def furniture(self, kind: str) -> list[tuple[str, int | None]]:
        r, (names, classes, typical) = self.random, FURNITURE[kind]
        start, end = self.opened(names, classes)
        out: list[tuple[str, int | None]] = [(start, None)]
        if r.random() < 0.35:
            return [*out, (f"{r.choice(typical.split())} {self.words(1, 15)}" if r.random() < 0.5 else self.words(1, 20), 0), (end, None)]
        if r.random() < 0.3:
            heading = r.choice(("h2", "h3", "h4"))
            out += [(f"<{heading}>", None), (f"{r.choice(('', f'{r.randint(0, 40)} '))}{' '.join(r.sample(typical.split(), r.randint(1, 2)))}", 0), (f"</{heading}>", None)]
        for _ in range(r.randint(1, 6)):
            text = " ".join(r.sample(typical.split(), r.randint(1, 3))) if r.random() < 0.4 else self.words(1, 30 if kind in ("comments", "sidebar", "advert", "notice", "footer") else 5)
            inner = r.choice(("li", "p", "div", "li", "p", "h3"))
            link = r.random() < (0.8 if kind in ("menu", "sidebar", "sharing") else 0.2)
            out += [(f"<{inner}>" + '<a href="/x">' * link, None), (text, 0), ("</a>" * link + f"</{inner}>", None)]
        return [*out, (end, None)]

    def article(self) -> list[tuple[str, int | None]]:
        r = self.random
        start, end = self.opened(*r.choice(BODIES)) if r.random() < 0.93 else ("", "")
        out: list[tuple[str, int | None]] = [(start, None)]
        if r.random() < 0.8:
            out += [("<h1>", None), (self.words(1, 12), 1), ("</h1>", None)]
        for _ in range(r.choice((0, 1, 2, 3, 5, 8, 15))):
            if r.random() < 0.08:
                outer, inner = r.choice((("ul", "li"), ("ol", "li"), ("ul", "li"), ("table", "td"), ("dl", "dd")))
                items = [x for _ in range(r.randint(1, 6)) for x in ((f"<{inner}>", None), (self.words(1, r.choice((4, 12))), 1), (f"</{inner}>", None))]
                out += [(f"<{outer}>", None), *items, (f"</{outer}>", None)]
            element = r.choice(("p", "p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "td", "div"))
            text = self.words(1, 8) if element in ("h2", "h3", "td") else self.words(1, r.choice((5, 40, 120)))
            inline = r.choice(("", "", "", "<b>", "<em>", '<a href="/y">'))
            closed = r.random() < 0.85 or element != "p"
            out += [(f"<{element}>{inline}", None), (text, 1), (f"{inline and '</' + inline[1:].split()[0].strip('>') + '>'}</{element}>" if closed else "<br>", None)]
            if r.random() < 0.1:
                out += self.furniture(r.choice(("advert", "sharing", "form", "sidebar")))
        return [*out, (end, None)]

    def wrapped(self, parts: list[tuple[str, int | None]], names: list[str], most: int) -> list[tuple[str, int | None]]:
        """``parts`` inside up to ``most`` more elements."""
        r = self.random
        for _ in range(r.randint(0, most)):
            element = r.choice(("div", "div", "div", "div", "section", "section", "main", "center"))
            name = " ".join(r.choice(names) if r.random() < 0.6 else "".join(r.choices(SYLLABLES, k=2)) for _ in range(r.choice((0, 1, 1, 1, 2, 4))))
            parts = [(f'<{element} {r.choice(("class", "id"))}="{name}">' if name else f"<{element}>", None), *parts, (f"</{element}>", None)]
        return parts

    def in_table(self, parts: list[list[tuple[str, int | None]]]) -> list[tuple[str, int | None]]:
        """``parts`` as the cells of a table, some of them beside each other."""
        r = self.random
        out: list[tuple[str, int | None]] = [("<table><tr>", None)]
        for i, part in enumerate(parts):
            row = "</tr><tr>" if i and r.random() < 0.5 else ""
            out += [(f"{row}<td{r.choice(("", " valign=top", " width=200"))}>", None), *part, ("</td>", None)]
        return [*out, ("</tr></table>", None)]

    def plain(self, kind: str) -> list[tuple[str, int | None]]:
        """Furniture without a telling element or name: links in a row, or a short line."""
        r, typical = self.random, FURNITURE[kind][2].split()
        if kind in ("menu", "sidebar", "sharing"):
            links = [" ".join(r.sample(typical, r.randint(1, 2))) if r.random() < 0.6 else self.words(1, 3).strip(".?") for _ in range(r.randint(3, 8))]
            between = r.choice(("<br>", " | ", " "))
            return [(between.join(f'<a href="/{i}">{x.capitalize()}</a>' for i, x in enumerate(links)), 0)]
        return [(" ".join(r.sample(typical, r.randint(2, 5))).capitalize() + f" {self.words(0, 4)}", 0)]

    def page(self) -> tuple[str, list[int]]:
        """A page, and for each of its text blocks whether it belongs to the article."""
        r = self.random
        rate = r.choice((0.1, 0.4, 0.6))
        before = [k for k in ("notice", "header", "menu", "advert", "form", "scriptless") if r.random() < rate]
        within = [k for k in ("sharing", "comments", "form") if r.random() < rate]
        after = [k for k in ("sidebar", "advert", "notice", "footer") if r.random() < rate]
        if r.random() < 0.2:
            before.append("sidebar")
        r.shuffle(before)
        title = [("<html><head><title>", None), (self.words(2, 10), 0), ("</title></head><body>", None)] if r.random() < 0.8 else []
        deep = r.choice((0, 0, 1, 3))
        tabled = r.random() < 0.15

        def furnished(kinds: list[str]) -> list[list[tuple[str, int | None]]]:
            return [self.wrapped(self.plain(k) if tabled and k in ("menu", "sidebar", "footer", "header", "sharing") else self.furniture(k), WRAPPERS, deep // 2) for k in kinds]

        post = self.wrapped(self.article(), POSTS, deep)
        # comments and the like often share the article's column
        column = self.wrapped([*post, *(x for part in furnished(within) for x in part)], WRAPPERS, deep)
        parts = [*furnished(before), column, *furnished(after)]
        body = self.in_table(parts) if tabled else self.wrapped([x for part in parts for x in part], WRAPPERS, deep)
        pieces = [*title, *body, ("</body></html>", None)]
        return "".join(x for x, _ in pieces), [x for _, x in pieces if x is not None]
