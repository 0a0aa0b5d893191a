"""Readers for landed feeds: price lines, API pages, weather payloads, bulletins and files."""
