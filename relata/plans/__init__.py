"""The site's jobs, each a function of ``(spark, data_dir, **settings)``.

* ``messaging``   reports over private messages
* ``people``      ages, birthdays, names, listings and likes
* ``network``     duplicate and closed accounts, friends and influence
* ``recommendations`` media that users are likely to like
* ``activity``    users active in the last days, from stored summaries
* ``club``        forums, flights, stock and retention
* ``shop``        stock, prices and catalog views
* ``chess``       wins, seats, game lengths and move numbers
* ``checks``      data-quality reports driven by the table specs
* ``maintenance`` deletes, retention, updates, migrations and guards
* ``transfer``    namespaces, dump and restore, partial export
* ``audit``       insert audit logs and bulk-generated accounts
* ``loads``       typed loads that quarantine rows breaking a rule
* ``changes``     applying batches of changes (ids, merges, moves, cascades)
"""
