"""Readers of the stored tables and raw daily files, and writers of exports."""
