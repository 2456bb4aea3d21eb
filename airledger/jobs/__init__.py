"""Batch jobs that read a network's inputs and publish documents or maintain tables."""
