"""Generate synthetic pages and their main text, for training when no real labelled pages are available.

Each page surrounds a randomly structured article with typical boilerplate. It uses one of five markup styles, from
semantic elements to no structure at all, and article sections often have ids typical of boilerplate. This teaches a
classifier how reliable markup is, and to fall back on word counts and link density.
"""

from random import Random
from string import ascii_lowercase

from ledgerrisk.defaults import SEED

NUM_PAGES = 1000

# Markup styles and their sampling weights.
_STYLES = {"semantic": 4, "named": 3, "anonymous": 2, "table": 1, "flat": 1}
# Maps each page part to its semantic tag and commonly used class names.
_PARTS = {
    "article": ("article", "article post story"),
    "header": ("header", "header masthead site-header"),
    "menu": ("nav", "menu nav breadcrumbs"),
    "sidebar": ("aside", "sidebar widget related"),
    "footer": ("footer", "footer site-footer copyright"),
    "newsletter": ("form", "newsletter subscribe"),
    "notice": (None, "notice cookie cookie-banner consent"),
    "advert": (None, "ad ads advert ad-slot sponsored"),
    "share": (None, "share social"),
    "comments": (None, "comment comments replies"),
}


def generate_example_pages(
    num_pages: int = NUM_PAGES, seed: int = SEED
) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs."""
    rng = Random(seed)
    return [
        _PageBuilder(rng, style).build()
        for style in rng.choices(list(_STYLES), _STYLES.values(), k=num_pages)
    ]


class _PageBuilder:
    def __init__(self, rng: Random, style: str):
        self.random = rng
        self.style = style
        self.main_text = []
        self.is_marked = style in ("semantic", "named")
        self.paragraph_tag = "div" if style != "flat" and self.chance(0.15) else "p"

    def build(self) -> tuple[str, str]:
        if self.chance(0.06):
            return self.paragraph(1, 25), self.main_text[0]
        before = self.some(self.notice, self.header, self.menu, self.advert, self.stray)
        article = self.article()
        after = self.some(
            self.stray, self.share, self.sidebar, self.comments, self.advert
        )
        after += self.some(self.newsletter, self.menu, self.footer)
        if "<h1>" in article and self.chance(0.2):
            before += f"<div><p>{self.text(2, 90)}</p></div>"
        body = (
            f"<table><tr>{before}{article}{after}</table>"
            if self.style == "table"
            else before + article + after
        )
        return f"<form>{body}</form>" if self.chance(0.05) else body, "\n".join(
            self.main_text
        )

    def article(self) -> str:
        headline = self.headline() if self.chance(0.85) else ""
        body = self.passages() + (
            self.comments(must_tell=True) if self.chance(0.25) else ""
        )
        if self.style != "flat" and self.chance(0.25):
            body = f"<div>{body}</div>"
        if self.style == "semantic" and self.chance(0.25):
            headline = f"<header>{headline}</header>"
        if self.style == "named" and self.chance(0.3):
            return f"<div {self.misleading_name()}>{headline}{body}</div>"
        if self.style in ("named", "anonymous") and self.chance(0.35):
            return self.wrap("article", headline + body) + self.wrap(
                "article", self.passages()
            )
        return self.wrap("article", headline + body)

    def headline(self) -> str:
        title = self.main(1, 14)
        tag = "h2" if self.chance(0.1) else "h1"
        return (
            f"<{tag}><a href=/>{title}</a></{tag}>"
            if self.chance(0.05)
            else f"<{tag}>{title}</{tag}>"
        )

    def passages(self) -> str:
        parts = [] if self.style == "semantic" else [self.paragraph(25, 150)]
        for _ in range(self.random.randint(not parts, 6)):
            parts.append(self.passage())
            if self.chance(0.08):
                parts.append(self.links())
            if self.chance(0.15):
                parts.append(self.advert() if self.is_marked else self.share())
            if self.style == "semantic" and self.chance(0.5):
                parts.append(
                    self.random.choice([self.footer, self.sidebar, self.newsletter])()
                )
        return "".join(parts)

    def passage(self) -> str:
        match self.random.choice(
            [
                "long",
                "long",
                "short",
                "short",
                "linked",
                "heading",
                "section",
                "list",
                "figures",
            ]
        ):
            case "short":
                return self.paragraph(1, 12) + (
                    self.paragraph(25, 90) if self.style == "flat" else ""
                )
            case "linked":
                plain_text = self.text(20, 50)
                link_text = self.text(1, 8)
                self.main_text.append(f"{plain_text} {link_text}")
                return f"<p>{plain_text} <a href=/>{link_text}</a></p>"
            case "heading":
                return self.heading() + self.paragraph(25, 120)
            case "section" if self.is_marked:
                return f"<section {self.misleading_name()}>{self.heading()}{self.paragraph(20, 120)}</section>"
            case "list" if self.style != "flat":
                return (
                    "<ul>"
                    + "".join(f"<li>{self.main(1, 20)}</li>" for _ in range(3))
                    + "</ul>"
                )
            case "figures" if self.is_marked:
                return (
                    "<table><tr>"
                    + "".join(f"<td>{self.main(1, 4)}" for _ in range(3))
                    + "</table>"
                )
        return self.paragraph(13, 250)

    def heading(self) -> str:
        tag = self.random.choice(["h2", "h3"])
        return f"<{tag}>{self.main(1, 8)}</{tag}>"

    def paragraph(self, min_words: int, max_words: int) -> str:
        return f"<{self.paragraph_tag}>{self.main(min_words, max_words)}</{self.paragraph_tag}>"

    def header(self) -> str:
        return self.wrap(
            "header", f"<div><a href=/>{self.text(1, 3)}</a></div>{self.remark()}"
        )

    def menu(self) -> str:
        return self.wrap("menu", self.links())

    def share(self) -> str:
        return self.wrap(
            "share", f"<p>{self.text(1, 2)} <a href=/>{self.text(5, 10)}</a></p>"
        )

    def sidebar(self) -> str:
        teasers = (
            f"<h3>{self.text(1, 3)}</h3>{self.links()}" if self.chance(0.7) else ""
        )
        return self.wrap("sidebar", teasers + self.remark())

    def comments(self, must_tell: bool = False) -> str:
        caption = self.random.choice(
            ["", "<h3>3 Comments</h3>", "<h2>Comments</h2>", "<h3>Replies</h3>"]
        )
        caption = "" if self.style == "flat" else caption
        has_author_link = self.chance(0.3) or not (
            caption or (self.is_marked and not must_tell)
        )
        texts = (
            self.text(2, self.random.choice([60, 60, 350]))
            for _ in range(self.random.randint(1, 3))
        )
        posts = [
            has_author_link * f"<a href=/>{self.text(1, 2)}</a>" + f"<p>{text}</p>"
            for text in texts
        ]
        if self.style != "flat" and self.chance(0.6):
            tag = "article" if self.style == "semantic" else "div"
            posts = [f"<{tag}>{post}</{tag}>" for post in posts]
        return self.wrap("comments", caption + "".join(posts))

    def stray(self) -> str:
        """Generate unmarked boilerplate, identifiable only by being outside the page's ``article`` element."""
        return self.remark() if self.style == "semantic" else ""

    def notice(self) -> str:
        return self.wrap("notice", self.remark())

    def advert(self) -> str:
        return self.wrap("advert", self.remark())

    def newsletter(self) -> str:
        return self.wrap("newsletter", self.remark())

    def footer(self) -> str:
        imprint = f"{self.text(2, 4)} <a href=/>{self.text(1, 3)}</a><br>"
        return self.wrap(
            "footer",
            imprint if self.chance(0.3) else self.some(self.links) + self.remark(),
        )

    def links(self) -> str:
        max_words = self.random.choice([3, 9, 30])
        items = (
            f"<li><a href=/>{self.text(1, max_words)}</a></li>"
            for _ in range(self.random.randint(2, 4))
        )
        return f"<ul>{''.join(items)}</ul>"

    def remark(self) -> str:
        text = self.text(1, self.random.choice([16, 60, 300]) if self.is_marked else 16)
        return self.random.choice(
            [f"<p>{text}</p>", f"<div>{text}</div>", f"{text}<br>"]
        )

    def wrap(self, part: str, html: str) -> str:
        tag, class_names = _PARTS[part]
        if self.style == "semantic" and tag:
            return f"<{tag}>{html}</{tag}>"
        if self.is_marked:
            return (
                f'<div class="{self.random.choice(class_names.split())}">{html}</div>'
            )
        return {
            "anonymous": f"<div>{html}</div>",
            "table": f"<td>{html}</td>",
            "flat": html,
        }[self.style]

    def misleading_name(self) -> str:
        _, class_names = self.random.choice(list(_PARTS.values()))
        return (
            f"id={self.random.choice(class_names.split())}" if self.chance(0.5) else ""
        )

    def some(self, *builders) -> str:
        probability = self.random.choice([0, 0.3, 0.5, 0.8])
        return "".join(builder() for builder in builders if self.chance(probability))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def main(self, min_words: int, max_words: int) -> str:
        self.main_text.append(self.text(min_words, max_words))
        return self.main_text[-1]

    def text(self, min_words: int, max_words: int) -> str:
        """Generate filler from a random word so that it differs from all other text on the page."""
        word = "".join(self.random.choices(ascii_lowercase, k=6))
        return " ".join([word] * self.random.randint(min_words, max_words))
