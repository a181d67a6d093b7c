"""Preparation of text, chat, web and vector tables for training language models."""
