"""Synthetic test data: text in artificial languages and edge-case documents."""

import re
import string
from random import Random

SYLLABLES = {
    "aa": "ka lo mi tu ren sha po".split(),
    "bb": "sch ung ver zü keit ach ö".split(),
    "cc": "eau ou é tion que oi ç".split(),
    "dd": "на ко ли ст во же ра".split(),
    "ee": "한 국 어 사 람 이 다".split(),
    "ff": "th ing wh ble ly ed nd".split(),
}
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "size",
    "score",
    "label",
    "overlap",
    "row",
    "count",
    "grams",
    "payload",
    "_place",
    "a.b",
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_prose(rng: Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(num_words)
        ).capitalize()
        + "."
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["x", "y", f"w{rng.randrange(10**6)}"]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering null, blank and very long texts, duplicate rows and texts, and null, negative and huge IDs."""
    rng = Random(0)
    plain_text = random_prose(rng, 40)
    long_text = random_prose(rng, 60_000)
    texts = [
        None,
        "",
        " \t\r\n",
        "1234 ?!",
        "one",
        "\0 🙂 É\xa0é",
        "a" * 30_000,
        long_text,
        plain_text,
        plain_text,
    ]
    return [
        *enumerate(texts),
        (9, plain_text),
        (None, random_prose(rng, 30)),
        (-5, random_prose(rng, 30)),
        (2**63 - 1, random_prose(rng, 30)),
    ]


def make_tokenizer_fuzz_texts(rng: Random, count: int) -> list[str]:
    """Generate short texts from characters and strings that tokenizers treat specially."""
    parts = [
        *"   \n\n\t\r\xa0\u3000\x85\0.,;:!?'-aAsé한🙂▁1",
        "'ll",
        "the",
        "..",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(count)]


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def components(adjacency: dict[int, set[int]]) -> dict[int, set[int]]:
    """Map each node to its connected component, including the node itself."""
    component_by_node: dict[int, set[int]] = {}
    for start in adjacency.keys():
        if start not in component_by_node:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = (
                    set().union(*(adjacency[node] for node in frontier)) - component
                )
            component_by_node |= dict.fromkeys(component, component)
    return component_by_node
