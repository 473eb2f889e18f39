"""Intermediate tables in the shared folder, so that a lost executor costs a re-read and not a re-run."""

from leafline.session import stored

__all__ = ["stored"]
