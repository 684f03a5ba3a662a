"""Entity resolution and dependency analysis: identities, aliases and supply networks."""
