"""Exchange rates: fetched documents, the rate topic and the rate history derived from it."""
