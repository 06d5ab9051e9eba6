"""Anti-money-laundering rules, their consequences and the scoring run."""
