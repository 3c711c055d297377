"""Text generator adapter and a deterministic stand-in.

A generator is called with a list of chat message lists and returns one
answer per list; ``max_tokens`` and ``temperature`` are passed through.
The stand-in writes an extractive answer from the prompt itself: the
verdict line and the first retrieved document's title and description."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass
class ExtractiveGenerator:
    def __call__(self, conversations: list[list[dict]], max_tokens: int = 1024,
                 temperature: float = 0.7) -> list[str]:
        answers = []
        for messages in conversations:
            user = next((m["content"] for m in reversed(messages) if m["role"] == "user"), "")
            question = user.split("\n", 1)[0]
            doc = re.search(r"- Weakness Id: (.*)\n(?:- Title: (.*)\n)?(?:- Description: (.*)\n)?", user)
            if doc:
                body = f"Closest catalog entry: CWE-{doc.group(1)} {doc.group(2) or ''}. {doc.group(3) or ''}"
            else:
                body = "No related catalog entry was retrieved."
            words = f"{question}\n{body}".split(" ")
            answers.append(" ".join(words[:max_tokens]))
        return answers
