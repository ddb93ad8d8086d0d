"""Tests for the corpus operators. All texts, pages and chats in this package are synthetic."""
