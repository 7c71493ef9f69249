"""Durable storage for intermediate and final results: the shared checkpoint directory and transactional stores."""
