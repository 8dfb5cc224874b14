-- uses: dim_calendar
SELECT data FROM dim_calendar
