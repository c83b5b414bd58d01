"""DataFrame-to-DataFrame operators over job runs, samples and stored history."""
