"""Structured Streaming maintenance of session facts and the merchant-day rollup."""
