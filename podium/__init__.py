"""podium: conversion analytics over ranked results, built on Spark DataFrames.

Given a fact table of placements (who finished where, with which deck) and a
registry of decks, podium computes each deck's appearances, top finishes,
conversion rate and first and last appearance, places decks in four
popularity/success quadrants, and produces chart-ready tables — plus the data
quality, ingestion, streaming and metagame jobs around that report.
"""

__version__ = "0.1.0"
