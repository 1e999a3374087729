"""Hand-worked end-to-end case: two small trip exports and a day-by-day set of readings.

The station names, riders and readings are made up for the tests.
"""

TRIPS_A = (
    "id,start,stop,c3,duration,c5,c6,c7,c8,c9,gender,born\n"
    '1,1/1/2014 8:00,1/1/2014 8:02,x,100,x,"Lake, ""North"", dock",x,x,x,Male,1980\n'
    '2,01/01/2014 23:59,1/2/2014 0:01,x,101,x,"two\nlines",x,x,x,Female,1981\n'
    "3,1/2/2014 9:00,1/2/2014 9:04,x,200,x,x,x,x,x,Male,1990\n"
    "4,1/2/2014 9:30,1/2/2014 9:40,x,abc,x,x,x,x,x,Male,1960\n"
    "5,1/3/2014 7:00,1/3/2014 7:05,x,302,x,x,x,x,x, ,1970\n"
    "6,1/4/2014 7:00,1/4/2014 7:07,x,400,x,x,x,x,x,Male,1970\n"
    "7,2014-01-02 09:00,2014-01-02 09:09,x,500,x,x,x,x,x,Male,1970\n"
    ",1/1/2014 8:00,1/1/2014 8:02,x,999,x,x,x,x,x,Male,1980\n"
    "9,,1/1/2014 8:02,x,999,x,x,x,x,x,Male,1980\n"
    "10,1/1/2014 8:00,,x,999,x,x,x,x,x,Male,1980\n"
    '11,1/1/2014 8:00,1/1/2014 8:02,x,"",x,x,x,x,x,Male,1980\n'
    "12,1/1/2014 8:00,1/1/2014 8:02,x,999,x,x,x,x,x,,1980\n"
    "13,1/1/2014 8:00,1/1/2014 8:02,x,999,x,x,x,x,x,Male,\n"
)

TRIPS_B = (
    "trip_id,starttime,stoptime,c3,tripduration,c5,c6,c7,c8,c9,gender,birthyear\n"
    "14,7/4/2014 12:00,7/4/2014 12:10,x,600,x,x,x,x,x,Female,1985\n"
    "14,7/4/2014 12:00,7/4/2014 12:10,x,600,x,x,x,x,x,Female,1985\n"
    "15,7/5/2014 12:00,7/5/2014 12:15,x,902.9,x,x,x,x,x,Male,1974.0,extra\n"
    "16,7/5/2014 13:00,7/5/2014 13:15,x,999\n"
)

# station, year, month, day, temperature, visibility, wind, fog, rain, snow, hail, thunder, tornado
WEATHER = [
    (725340, 2014, 1, 1, 20.0, 5.0, 10.0, 1, 0, 1, 0, 0, 0),
    (725340, 2014, 1, 1, 22.0, 7.0, 12.0, 0, 0, 1, 0, 0, 0),
    (999999, 2014, 1, 1, 99.0, 1.0, 50.0, 0, 1, 0, 1, 1, 1),
    (725340, 2014, 1, 2, 30.0, 10.0, 5.0, 0, 0, 0, 0, 0, 0),
    (725340, 2014, 1, 3, 32.0, 7.0, 7.0, 0, 1, 0, 0, 0, 0),
    (725340, 2014, 1, 3, 33.0, 8.0, 8.0, 0, 0, 0, 0, 0, 0),
    (725340, 2014, 1, 3, 34.0, 9.0, 9.0, 0, 0, 0, 0, 0, 0),
    (999999, 2014, 1, 4, 40.0, 10.0, 5.0, 0, 0, 0, 0, 0, 1),
    (725340, 2014, 1, 5, -10.0, 1.0, 30.0, 0, 0, 1, 1, 0, 0),
    (725340, 2014, 7, 4, 80.0, 9.0, 6.0, 0, 1, 0, 0, 1, 0),
    (725340, 2014, 7, 5, 85.0, 10.0, 4.0, 0, 0, 0, 0, 0, 0),
]

RIDES = [
    ("1", "1/1/2014", 1, 1, 2014, 100, "Male", 1980),
    ("2", "01/01/2014", 1, 1, 2014, 101, "Female", 1981),
    ("3", "1/2/2014", 1, 2, 2014, 200, "Male", 1990),
    ("4", "1/2/2014", 1, 2, 2014, None, "Male", 1960),
    ("5", "1/3/2014", 1, 3, 2014, 302, " ", 1970),
    ("6", "1/4/2014", 1, 4, 2014, 400, "Male", 1970),
    ("7", "2014-01-02", None, None, None, 500, "Male", 1970),
    ("14", "7/4/2014", 7, 4, 2014, 600, "Female", 1985),
    ("14", "7/4/2014", 7, 4, 2014, 600, "Female", 1985),
    ("15", "7/5/2014", 7, 5, 2014, 902, "Male", 1974),
]

DAILY_FACTS = [
    (2014, 1, 1, 101, 2, 34, 21.0, 6.0, 11.0, 1, 0, 1, 0, 0, 0, 0),
    (2014, 1, 2, 200, 1, 40, 30.0, 10.0, 5.0, 0, 0, 0, 0, 0, 0, 1),
    (2014, 1, 3, 302, 1, 45, 33.0, 8.0, 8.0, 0, 0, 0, 0, 0, 0, 0),
    (2014, 7, 4, 600, 2, 30, 80.0, 9.0, 6.0, 0, 1, 0, 0, 1, 0, 0),
    (2014, 7, 5, 902, 1, 41, 85.0, 10.0, 4.0, 0, 0, 0, 0, 0, 0, 1),
]

MONTHLY_VIEW = [
    (1, "January", 176, 4, 38, 28.0, 8.0, 8.0),
    (7, "July", 700, 3, 33, 82.5, 9.5, 5.0),
]

WEATHER_VIEW = [(2014, 1, 101, 2, 600, 2, 101, 2, None, 0, 600, 2, None, 0, 551, 2)]
