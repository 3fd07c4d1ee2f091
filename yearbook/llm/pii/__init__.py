"""PII detection using weak supervision, with no hand-labelled spans.

`candidates` generates high-recall candidate spans. `labelers` vote on them using patterns, word lists and context.
`label_model` estimates each labeler's reliability from their agreement, and `detector` trains a span classifier
on the resulting soft labels, applies it and redacts the spans classified as PII.
"""
