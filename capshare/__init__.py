"""Analyse how football teams allocate salary cap and draft capital by position, and how that relates to wins."""

from capshare.rules import STANDARD, Rules

__all__ = ["STANDARD", "Rules"]
