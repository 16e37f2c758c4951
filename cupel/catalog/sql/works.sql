-- The newest acceptable copy of each work.
${works_where(true)}
