-- The Silver episode table, apart from its load time.
${typed_episodes}
