"""Readers and writers: catalog exports, change feeds, stored samples, exposition text."""
